-- Age and fare under the most likely Yeo-Johnson power, trying the whole grid.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), cells AS (
    SELECT is_train, passenger_id, unnest(['age', 'fare']) AS feature, unnest([age, fare]) AS x FROM pooled
), fitted AS (
    SELECT * FROM cells WHERE x IS NOT NULL
), grid AS (
    SELECT feature, unnest(range(-200, 201)) / 100 AS power
    FROM fitted
    GROUP BY feature
    HAVING count(DISTINCT x) > 1
), tried AS (
    SELECT feature, power,
           -count(*) / 2 * ln(var_pop(
               if(x >= 0, if(power = 0, ln(x + 1), (pow(x + 1, power) - 1) / power),
                  -if(power = 2, ln(1 - x), (pow(1 - x, 2 - power) - 1) / (2 - power)))
           )) + (power - 1) * sum(sign(x) * ln(abs(x) + 1)) AS likelihood
    FROM fitted JOIN grid USING (feature)
    GROUP BY feature, power
), best AS (
    SELECT feature, first(power ORDER BY likelihood DESC, power) AS found FROM tried GROUP BY feature
), applied AS (
    SELECT *, coalesce(found, 1) AS power,
           if(x >= 0, if(power = 0, ln(x + 1), (pow(x + 1, power) - 1) / power),
                  -if(power = 2, ln(1 - x), (pow(1 - x, 2 - power) - 1) / (2 - power))) AS t
    FROM cells LEFT JOIN best USING (feature)
)
SELECT is_train, passenger_id,
       max(power) FILTER (feature = 'age') AS age_lambda, max(t) FILTER (feature = 'age') AS age_t,
       max(power) FILTER (feature = 'fare') AS fare_lambda, max(t) FILTER (feature = 'fare') AS fare_t
FROM applied
GROUP BY is_train, passenger_id
