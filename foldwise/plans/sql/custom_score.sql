-- Squared error and logistic loss per model and resample.
WITH scored AS (
    SELECT DISTINCT * FROM member_scores WHERE probability IS NOT NULL
), clipped AS (
    SELECT *, least(greatest(probability, 0.001), 0.999) AS p FROM scored
)
SELECT model, repeat_no, fold_no, unnest(['squared_error', 'log_loss']) AS scorer, count(*) AS n,
       unnest([avg(pow(survived - probability, 2)), -avg(survived * ln(p) + (1 - survived) * ln(1 - p))]) AS value
FROM clipped
GROUP BY model, repeat_no, fold_no
