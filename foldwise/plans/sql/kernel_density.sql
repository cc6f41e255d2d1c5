-- A Gaussian density of each model's probabilities at fifty points.
WITH scored AS (
    SELECT DISTINCT * FROM member_scores WHERE probability IS NOT NULL
), spreads AS (
    SELECT model, min(probability) AS lo, max(probability) AS hi,
           quantile_cont(probability, 0.75) - quantile_cont(probability, 0.25) AS iqr,
           0.9 * least(stddev_samp(probability), nullif(iqr, 0) / 1.34) * pow(count(*), -0.2) AS bandwidth
    FROM scored
    GROUP BY model
), points AS (
    SELECT *, lo - 3 * bandwidth + (point - 1) * (hi - lo + 6 * bandwidth) / 49 AS x
    FROM spreads, range(1, 51) AS numbers(point)
    WHERE lo < hi
)
SELECT model, point::INT AS point_no, bandwidth, x,
       greatest(avg(exp(-pow((x - probability) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())), 1e-12) AS density
FROM points JOIN scored USING (model)
GROUP BY ALL
