-- Each model's AUC, from the mean rank of its positives.
WITH scored AS (
    SELECT DISTINCT * FROM member_scores WHERE probability IS NOT NULL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY model ORDER BY probability)
               + (count(*) OVER (PARTITION BY model, probability) - 1) / 2 AS mid_rank
    FROM scored
), summary AS (
    SELECT model,
           count(*) FILTER (probability IS NULL) AS n_unscored,
           count(probability) FILTER (survived = 1) AS n_positive,
           count(probability) FILTER (survived = 0) AS n_negative,
           (avg(mid_rank) FILTER (survived = 1 AND probability IS NOT NULL) - (n_positive + 1) / 2)
               / nullif(n_negative, 0) AS auc,
           avg((probability >= 0.5)::INT) FILTER (survived = 1) AS sensitivity,
           avg((probability < 0.5)::INT) FILTER (survived = 0) AS specificity
    FROM ranked
    GROUP BY model
)
SELECT model, n_positive, n_negative, auc, greatest(auc, 1 - auc) AS oriented_auc,
       (sensitivity + specificity) / 2 AS label_auc
FROM summary
