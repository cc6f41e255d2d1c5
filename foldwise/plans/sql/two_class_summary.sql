-- Every candidate's metrics in each resample; AUC comes from the mean rank of the positives.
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
)
SELECT * FROM summary
