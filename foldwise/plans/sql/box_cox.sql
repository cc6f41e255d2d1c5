-- Age and fare under the most likely Box-Cox power, trying the whole grid.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), cells AS (
    SELECT is_train, passenger_id, unnest(['age', 'fare']) AS feature, unnest([age, fare]) AS x FROM pooled
), fitted AS (
    SELECT * FROM cells WHERE is_train AND x IS NOT NULL
), grid AS (
    SELECT feature, unnest(range(-20, 21)) / 10 AS power
    FROM fitted
    GROUP BY feature
    HAVING count(DISTINCT x) > 1 AND min(x) > 0
), tried AS (
    SELECT feature, power,
           -count(*) / 2 * ln(var_pop(
               if(power = 0, ln(x), (pow(x, power) - 1) / power)
           )) + (power - 1) * sum(ln(x)) AS likelihood
    FROM fitted JOIN grid USING (feature)
    GROUP BY feature, power
), best AS (
    SELECT feature, first(power ORDER BY likelihood DESC, power) AS found FROM tried GROUP BY feature
), applied AS (
    SELECT *, found AS power,
           CASE WHEN power IS NULL THEN x WHEN x > 0 THEN if(power = 0, ln(x), (pow(x, power) - 1) / power) END AS t
    FROM cells LEFT JOIN best USING (feature)
)
SELECT is_train, passenger_id,
       max(power) FILTER (feature = 'age') AS age_lambda, max(t) FILTER (feature = 'age') AS age_t,
       max(power) FILTER (feature = 'fare') AS fare_lambda, max(t) FILTER (feature = 'fare') AS fare_t
FROM applied
GROUP BY is_train, passenger_id
