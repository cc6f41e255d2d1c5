-- True and false positives at every distinct probability.
WITH scored AS (
    SELECT DISTINCT * FROM member_scores WHERE probability IS NOT NULL
)
SELECT DISTINCT model, dense_rank() OVER falling AS point_no, probability AS threshold,
       count(*) FILTER (survived = 1) OVER falling AS tp, count(*) FILTER (survived = 0) OVER falling AS fp,
       tp / nullif(sum(survived) OVER whole, 0) AS tpr, fp / nullif(sum(1 - survived) OVER whole, 0) AS fpr
FROM scored
WINDOW whole AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY probability DESC)
