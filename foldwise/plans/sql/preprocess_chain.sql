-- Standardised, median-filled rows divided by their length.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), cells AS (
    SELECT is_train, passenger_id, sex, unnest(['pclass', 'age', 'sibsp', 'parch', 'fare']) AS feature,
           unnest([pclass, age, sibsp, parch, fare]) AS x
    FROM pooled
), fitted AS (
    SELECT feature, avg(x) AS mean, stddev_samp(x) AS sd, median(x) AS middle
    FROM cells
    WHERE is_train
    GROUP BY feature
    HAVING count(DISTINCT x) > 1
), standardised AS (
    SELECT *, (coalesce(x, middle) - mean) / sd AS z FROM cells LEFT JOIN fitted USING (feature)
), signs AS (
    SELECT *, z / coalesce(nullif(sqrt(sum(z * z) OVER (PARTITION BY is_train, passenger_id)), 0), 1) AS s
    FROM standardised
)
SELECT is_train, passenger_id,
       max(s) FILTER (feature = 'pclass') AS pclass,
       max(s) FILTER (feature = 'age') AS age,
       max(s) FILTER (feature = 'sibsp') AS sibsp,
       max(s) FILTER (feature = 'parch') AS parch,
       max(s) FILTER (feature = 'fare') AS fare,
       sex
FROM signs
GROUP BY ALL
