"""Test that feature selection and grid tuning follow their documented rules and find the informative features."""

import math

import pandas as pd
import pytest

from foldwise.plans import selection
from foldwise.sources.outputs import OutputFolder
from tests.support import assert_close, auc, job, compute_two_sided_t_p_value

INFORMATIVE_FEATURES = {"sex_code", "title_code"}


def assert_beats_sex_baseline(tables, accuracy: float) -> None:
    assert (
        (tables.train.female == tables.train.survived).mean() - 0.01 <= accuracy < 0.9
    )


@job(selection.recursive_elimination, prepared=True)
def test_recursive_elimination_selects_most_accurate_subset(spark, tables, ran):
    actual = ran.frame.set_index("n_features")
    ranking = actual.features[11].split(",")
    assert list(actual.index) == [*range(1, 10), 11] and len(set(ranking)) == 11
    assert all(
        features.split(",") == ranking[:size]
        for size, features in actual.features.items()
    )
    (best_size,) = actual.index[actual.chosen]
    assert best_size == actual.accuracy.idxmax() and INFORMATIVE_FEATURES & set(
        ranking[:best_size]
    )
    assert_beats_sex_baseline(tables, actual.accuracy[best_size])
    assert_close(
        pd.read_csv(ran.out / "fold_scores.csv").groupby("n_features").kappa.mean(),
        actual.kappa,
    )
    assert set(OutputFolder(spark, str(ran.out)).load("final_model").features) <= set(
        ranking[:best_size]
    )


@job(selection.elimination_importance)
def test_elimination_keeps_most_important_features_at_each_subset_size(any_tables, ran):
    actual = ran.frame
    folds = actual.query("fold_no > 0")
    final = actual.query("fold_no == 0")
    assert folds.groupby("fold_no").size().to_dict() == dict.fromkeys(range(1, 6), 56)
    assert set(final.n_features) == {len(final)} and INFORMATIVE_FEATURES & set(
        final.feature
    )
    for (_, size), rows in actual.groupby(["fold_no", "n_features"]):
        assert (
            list(rows.place) == list(range(1, size + 1))
            and rows.importance.is_monotonic_decreasing
        )
    assert (
        (folds.groupby(["fold_no", "place"])[["feature", "importance"]].nunique() == 1)
        .all()
        .all()
    )
    assert_close(
        actual.feature_total,
        actual.feature.map(folds.groupby("feature").importance.sum()),
    )


@job(selection.select_by_filter)
def test_anova_filter_selects_significant_features(tables, ran):
    actual = ran.frame.set_index("feature")
    train = tables.train
    train = train.assign(
        name_length=train.name.str.len(), no_ticket=train.ticket.fillna("") == ""
    )
    assert len(actual) == 8 and actual.folds_selected["female"] == 5
    for feature, row in actual.iterrows():
        n = train[feature].count()
        r = train[feature].astype(float).corr(train.survived)
        statistic = (n - 2) * r**2 / (1 - r**2)
        assert_close(
            [row.f_statistic, row.p_value],
            [statistic, max(compute_two_sided_t_p_value(statistic**0.5, n - 2), 1e-12)],
            1e-6,
        )
        assert row.selected == (row.p_value <= 0.05)
    assert_beats_sex_baseline(tables, *set(actual.cv_accuracy))


@job(selection.select_annealing, prepared=True)
def test_simulated_annealing_follows_acceptance_and_restart_rules(tables, ran):
    actual = ran.frame
    assert (
        len(actual) == 5 * 300
        and actual[["fitness", "outer_accuracy"]].max().max() < 0.9
    )
    assert (
        actual.groupby(["fold_no", "features"]).fitness.nunique() == 1
    ).all() and not actual.accepted.all()
    for _, steps in actual.sort_values("step_no").groupby("fold_no"):
        current = best = next(steps.itertuples())
        steps_since_improvement = 0
        for step in list(steps.itertuples())[1:]:
            assert (
                len(set(step.features.split(",")) ^ set(current.features.split(",")))
                == 1
            )
            assert step.accepted or step.fitness < current.fitness
            current = step if step.accepted else current
            steps_since_improvement = steps_since_improvement + 1
            if step.fitness > best.fitness:
                best, steps_since_improvement = step, 0
            elif steps_since_improvement % 10 == 0:
                current = best
        assert INFORMATIVE_FEATURES & set(best.features.split(","))
    final_subset = pd.read_csv(ran.out / "final_subset.csv")
    accuracy_by_step = pd.read_csv(ran.out / "outer_accuracy.csv", index_col=0)
    assert final_subset.step_no[0] == accuracy_by_step.mean_outer_accuracy.idxmax()


@job(selection.select_genetic, prepared=True)
def test_genetic_selection_best_fitness_never_decreases(tables, ran):
    actual = ran.frame
    best_fitness = actual.query("rank_no == 1").pivot(
        index="fold_no", columns="generation_no", values="fitness"
    )
    assert len(actual) == 3 * 2 * 50 and (best_fitness[2] >= best_fitness[1]).all()
    (chosen,) = actual.query("chosen").itertuples()
    assert chosen.fold_no == 0 and INFORMATIVE_FEATURES & set(
        chosen.features.split(",")
    )
    assert_beats_sex_baseline(tables, chosen.fitness)


@job(selection.select_shadow_features)
def test_shadow_selection_confirms_informative_features_but_not_noise(tables, ran):
    actual = ran.frame.set_index("feature")
    confirmed = set(actual.query("decision == 'confirmed'").index)
    assert (
        "female" in confirmed
        and confirmed & {"pclass", "fare"}
        and "id_digit" not in confirmed
    )
    for _, trials, hits, decision in actual.itertuples():
        binomial_pmf = [math.comb(trials, k) / 2**trials for k in range(trials + 1)]
        assert (decision == "confirmed") == (7 * sum(binomial_pmf[hits:]) < 0.01)
        assert (decision == "rejected") == (7 * sum(binomial_pmf[: hits + 1]) < 0.01)
        assert decision != "tentative" or trials >= 20
