-- Posterior chances of Gaussian naive Bayes for the test rows.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), cells AS (
    SELECT is_train, passenger_id, survived, unnest([1, 2, 3, 4, 5, 6]) AS feature,
           unnest([pclass, (sex = 'female')::INT, age, sibsp, parch, fare]) AS x
    FROM pooled
), normals AS (
    SELECT feature, 2 * survived - 1 AS side, avg(x) AS mean, stddev_samp(x) AS sd
    FROM cells
    WHERE is_train
    GROUP BY feature, survived
    QUALIFY min(count(DISTINCT x)) OVER (PARTITION BY feature) > 1
), evidence AS (
    SELECT passenger_id, coalesce(sum(-side * (ln(sd) + pow((x - mean) / sd, 2) / 2)), 0) AS log_ratio
    FROM cells LEFT JOIN normals USING (feature)
    WHERE NOT is_train
    GROUP BY passenger_id
)
SELECT passenger_id, greatest(1 / (1 + (1 - prior) / prior * exp(least(-log_ratio, 700))), 1e-12) AS probability,
       (probability >= 0.5)::INT AS prediction
FROM evidence, (SELECT avg(survived) AS prior FROM passengers_train)
