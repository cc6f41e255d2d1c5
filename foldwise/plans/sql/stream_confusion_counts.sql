-- Confusion counts per model and day.
SELECT model, scored_at::DATE AS score_date,
       count(*) FILTER (probability >= 0.5 AND survived = 1) AS tp,
       count(*) FILTER (probability >= 0.5 AND survived = 0) AS fp,
       count(*) FILTER (probability < 0.5 AND survived = 1) AS fn,
       count(*) FILTER (probability < 0.5 AND survived = 0) AS tn,
       count(*) FILTER (probability IS NULL) AS n_unscored,
       avg(((probability >= 0.5)::INT = survived)::INT) AS accuracy
FROM (SELECT DISTINCT * FROM member_scores)
GROUP BY ALL
