"""Feature selection jobs for the passenger data. Tree models discretise each feature into at most ``max_bins`` bins."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.functions.values import indicator
from foldwise.learners.trees.forests import DepthLimitedTree, RandomForest
from foldwise.learning.bins import DEFAULT_BINS
from foldwise.learning.data import TrainingData
from foldwise.learning.rows import ALL_ROWS, Folds
from foldwise.learning.tuning import SelfTuningLearner
from foldwise.operators.aggregates import Aggregate
from foldwise.operators.resampling import with_nested_folds
from foldwise.plans.features import FEATURES, get_prepared_tables
from foldwise.plans.passengers import (
    BASIC_FEATURES,
    KEY,
    LABEL,
    CONTINUOUS_COLUMNS,
    load_train,
)
from foldwise.preprocessing.imputation import fit_median_imputer
from foldwise.selection.elimination import EliminationResult, eliminate_features
from foldwise.selection.filtering import filter_features
from foldwise.selection.scorers import KeepPredicate, is_significant
from foldwise.selection.search import (
    FULL_DATA_RESAMPLE,
    SearchResults,
    run_simulated_annealing,
    run_genetic_search,
)
from foldwise.selection.shadows import ShadowTest, judge_against_shadows, not_rejected
from foldwise.selection.subset_trees import SubsetEvaluator
from foldwise.sources.outputs import OutputFolder, create_summary_df

OUTER_FOLDS = Folds(("outer_fold",), 5)
INNER_FOLDS = Folds(("inner_fold",), 3)


def _build_cv_data(
    train_df: DataFrame,
    features: Sequence[str],
    seed: int,
    max_bins: int,
    *folds: Folds,
) -> TrainingData:
    fold_counts = {
        column: count for level in folds for column, count in level.sizes.items()
    }
    folds_df = with_nested_folds(train_df, KEY, LABEL, fold_counts, seed)
    return TrainingData(
        folds_df, KEY, LABEL, features, list(fold_counts), seed=seed, max_bins=max_bins
    )


def _load_prepared_cv_data(
    data_dir: str, out: OutputFolder, seed: int, max_bins: int, *folds: Folds
) -> TrainingData:
    return _build_cv_data(
        get_prepared_tables(data_dir, out, seed)[0], FEATURES, seed, max_bins, *folds
    )


def _run_elimination(
    data_dir: str,
    out: OutputFolder,
    sizes: Sequence[int],
    forest: RandomForest,
    seed: int,
    max_bins: int,
) -> EliminationResult:
    with _load_prepared_cv_data(data_dir, out, seed, max_bins, OUTER_FOLDS) as data:
        return eliminate_features(data, forest, OUTER_FOLDS, sizes)


def recursive_elimination(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sequence[int] = range(1, 10),
    forest: RandomForest = RandomForest(),
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Run recursive feature elimination on the prepared features and save the forest for the best subset size."""
    out = OutputFolder.for_job(spark, "recursive_elimination", out_dir)
    result = _run_elimination(data_dir, out, sizes, forest, seed, max_bins)
    out.save("final_model", result.models[result.best_size])
    out.write_report(
        "fold_scores",
        (
            {
                "fold_no": fold.fold_no,
                "n_features": size,
                "features": ",".join(result.rankings[fold][:size]),
            }
            | metrics
            for size, scores in result.scores.items()
            for fold, metrics in scores.items()
        ),
    )
    rows = (
        (
            n,
            ",".join(result.ranking[:n]),
            result.mean(n, "accuracy"),
            result.mean(n, "kappa"),
            n == result.best_size,
        )
        for n in result.scores
    )
    return create_summary_df(
        spark,
        rows,
        "n_features int, features string, accuracy double, kappa double, chosen boolean",
    )


def elimination_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sequence[int] = range(1, 10),
    forest: RandomForest = RandomForest(),
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Return the importance of the features retained by recursive feature elimination, per fold and subset size.

    Fold 0 is the final forest. ``feature_total`` sums a feature's importance over all rows outside fold 0.
    """
    out = OutputFolder.for_job(spark, "elimination_importance", out_dir)
    result = _run_elimination(data_dir, out, sizes, forest, seed, max_bins)
    rows, totals = [], Counter()
    for fold, importance in result.importances.items():
        for size in result.scores:
            for rank, feature in enumerate(result.rankings[fold][:size], start=1):
                rows.append((fold.fold_no, size, feature, rank, importance[feature]))
                totals[feature] += importance[feature]
    final_importance = result.models[result.best_size].importance()
    selected = sorted(
        result.ranking[: result.best_size], key=final_importance.get, reverse=True
    )
    rows += [
        (0, len(selected), feature, rank, final_importance[feature])
        for rank, feature in enumerate(selected, start=1)
    ]
    schema = "fold_no int, n_features int, feature string, place int, importance double, feature_total double"
    return create_summary_df(spark, ((*row, totals[row[2]]) for row in rows), schema)


def select_by_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid_size: int = 3,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    scorer: Aggregate | None = None,
    keep: KeepPredicate = is_significant,
) -> DataFrame:
    """Select features with a univariate test for class differences and cross-validate a tuned tree on them.

    With a custom ``scorer`` and ``keep`` predicate, the custom score replaces the F statistic.
    """
    derived_columns = {
        "name_length": length("name"),
        "no_ticket": 1 - indicator(col("ticket") != ""),
    }
    train_df = load_train(spark, data_dir).withColumns(derived_columns)
    features = [*BASIC_FEATURES, *derived_columns]
    tree = SelfTuningLearner(
        learner=DepthLimitedTree(),
        folds=INNER_FOLDS,
        metric="accuracy",
        grid_size=grid_size,
    )
    with _build_cv_data(
        train_df, features, seed, max_bins, OUTER_FOLDS, INNER_FOLDS
    ) as data:
        result = filter_features(data, tree, OUTER_FOLDS, scorer, keep)
    OutputFolder.for_job(spark, "select_by_filter", out_dir).save(
        "final_model", result.model
    )
    return create_summary_df(
        spark,
        (
            (
                f,
                *result.tests[f],
                f in result.selected,
                sum(f in subset for subset in result.selected_in_folds),
                result.accuracy,
            )
            for f in features
        ),
        "feature string, f_statistic double, p_value double, selected boolean, folds_selected int, cv_accuracy double",
    )


def _write_final_subset_report(
    results: SearchResults, evaluator: SubsetEvaluator, out: OutputFolder
) -> None:
    steps = enumerate(results.outer_accuracies(), start=1)
    out.write_report(
        "outer_accuracy",
        (
            {"step_no": step, "mean_outer_accuracy": accuracy}
            for step, accuracy in steps
        ),
    )
    summary = {
        "features": ",".join(evaluator.names(results.final.subset)),
        "fitness": results.final.fitness.inner,
    }
    out.write_report("final_subset", [{"step_no": results.best_step_no} | summary])


def select_annealing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: int = 300,
    max_depth: int = 5,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Search the prepared features by simulated annealing, report the final subset and return each outer fold's trace.

    Each subset is evaluated with a decision tree whose depth is tuned up to ``max_depth``.
    """
    out = OutputFolder.for_job(spark, "select_annealing", out_dir)
    with _load_prepared_cv_data(
        data_dir, out, seed, max_bins, OUTER_FOLDS, INNER_FOLDS
    ) as data:
        evaluator = SubsetEvaluator(data, INNER_FOLDS, max_depth)
        results = run_simulated_annealing(evaluator, OUTER_FOLDS, steps)
    _write_final_subset_report(results, evaluator, out)
    return create_summary_df(
        spark,
        (
            (
                fold.fold_no,
                trial.step_no,
                ",".join(evaluator.names(trial.subset)),
                *trial.fitness,
                trial.accepted,
            )
            for fold in OUTER_FOLDS.resamples()
            for trial in results.visits[fold]
        ),
        "fold_no int, step_no int, features string, fitness double, outer_accuracy double, accepted boolean",
    )


def select_genetic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    generations: int = 2,
    population: int = 50,
    max_depth: int = 5,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Search the prepared features with a genetic algorithm, in two outer folds and on the full data (fold 0).

    Return each generation's subsets in descending order of fitness; ``chosen`` marks the final subset. Each subset
    is evaluated with a decision tree whose depth is tuned up to ``max_depth``.
    """
    out = OutputFolder.for_job(spark, "select_genetic", out_dir)
    outer_folds = Folds(("outer_fold",), 2)
    with _load_prepared_cv_data(
        data_dir, out, seed, max_bins, outer_folds, INNER_FOLDS
    ) as data:
        evaluator = SubsetEvaluator(data, INNER_FOLDS, max_depth)
        results = run_genetic_search(evaluator, outer_folds, generations, population)
    _write_final_subset_report(results, evaluator, out)
    final_trial, rows = results.final, []
    for fold, trials in results.visits.items():
        for i, trial in enumerate(trials):
            features = ",".join(evaluator.names(trial.subset))
            fitness, outer_accuracy = trial.fitness
            outer_accuracy = None if fold == FULL_DATA_RESAMPLE else outer_accuracy
            rows.append(
                (
                    fold.fold_no,
                    trial.step_no,
                    i % population + 1,
                    features,
                    fitness,
                    outer_accuracy,
                    trial is final_trial,
                )
            )
    return create_summary_df(
        spark,
        rows,
        "fold_no int, generation_no int, rank_no int, features string, fitness double, outer_accuracy double, "
        "chosen boolean",
    )


def select_shadow_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test: ShadowTest = ShadowTest(),
    forest: RandomForest = RandomForest(trees=50),
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Confirm or reject each feature against permuted shadow features, using the ID's last digit as a control."""
    train_df = load_train(spark, data_dir).withColumn("id_digit", F.abs(col(KEY) % 10))
    imputed_df = fit_median_imputer(train_df, CONTINUOUS_COLUMNS).transform(train_df)
    features = [*BASIC_FEATURES, "id_digit"]
    with TrainingData(
        imputed_df, KEY, LABEL, features, seed=seed, max_bins=max_bins
    ) as data:
        (decisions,) = judge_against_shadows(data, [(test, features, ALL_ROWS)])
        model = replace(forest, features=not_rejected(decisions)).fit(data)
    OutputFolder.for_job(spark, "select_shadow_features", out_dir).save(
        "final_model", model
    )
    rows = ((feature, *astuple(decision)) for feature, decision in decisions.items())
    return create_summary_df(
        spark, rows, "feature string, rounds int, hits int, decision string"
    )
