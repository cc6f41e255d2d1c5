-- Mean and spread of each candidate's metrics, with each model's winner.
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY candidate_id, repeat_no, fold_no ORDER BY probability)
               + (count(*) OVER (PARTITION BY candidate_id, repeat_no, fold_no, probability) - 1) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM tuning_scores)
), summary AS (
    SELECT candidate_id, repeat_no, fold_no,
           count(*) FILTER (probability IS NULL) AS n_unscored,
           count(probability) FILTER (survived = 1) AS n_positive,
           count(probability) FILTER (survived = 0) AS n_negative,
           (avg(mid_rank) FILTER (survived = 1 AND probability IS NOT NULL) - (n_positive + 1) / 2)
               / nullif(n_negative, 0) AS auc,
           avg((probability >= 0.5)::INT) FILTER (survived = 1) AS sensitivity,
           avg((probability < 0.5)::INT) FILTER (survived = 0) AS specificity
    FROM ranked
    GROUP BY candidate_id, repeat_no, fold_no
), profile AS (
    SELECT candidate_id, model, settings, count(auc) AS n_resamples,
           avg(auc) AS auc_mean, stddev_samp(auc) AS auc_sd,
           avg(sensitivity) AS sensitivity_mean, stddev_samp(sensitivity) AS sensitivity_sd,
           avg(specificity) AS specificity_mean, stddev_samp(specificity) AS specificity_sd
    FROM tuning_candidates LEFT JOIN (SELECT * FROM summary WHERE auc IS NOT NULL) USING (candidate_id)
    GROUP BY ALL
)
SELECT *,
       n_resamples > 0
           AND row_number() OVER (PARTITION BY model ORDER BY round(auc_mean, 9) DESC, candidate_id) = 1 AS is_best
FROM profile
