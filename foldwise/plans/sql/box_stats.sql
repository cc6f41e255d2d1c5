-- Quartiles, whiskers and outliers of the fares per class and outcome.
WITH quartiles AS (
    SELECT pclass, survived, quantile_cont(fare, 0.25) AS q1, median(fare) AS median, quantile_cont(fare, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
    FROM passengers_train
    WHERE fare IS NOT NULL
    GROUP BY pclass, survived
)
SELECT pclass, survived, count(fare) AS n, q1, median, q3,
       min(fare) FILTER (fare >= low_fence) AS whisker_low, max(fare) FILTER (fare <= high_fence) AS whisker_high,
       count(*) FILTER (fare < low_fence) AS n_below, count(*) FILTER (fare > high_fence) AS n_above
FROM passengers_train JOIN quartiles USING (pclass, survived)
GROUP BY ALL
