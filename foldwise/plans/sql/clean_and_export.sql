-- Both tables with title, deck and training standard scores.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), rules AS (
    SELECT ['Mr', 'Mrs', 'Mme', 'Miss', 'Ms', 'Mlle', 'Capt', 'Major', 'Col', 'Master', 'Rev', 'Dr', 'Don',
            'Countess', 'Jonkheer'] AS patterns
), scales AS (
    SELECT avg(age) AS age_mean, coalesce(nullif(stddev_samp(age), 0), 1) AS age_sd,
           avg(fare) AS fare_mean, coalesce(nullif(stddev_samp(fare), 0), 1) AS fare_sd
    FROM passengers_train
), matches AS (
    SELECT *, regexp_extract_all(name, '\pL+') AS words,
           list_filter(patterns, lambda p: list_contains(words, p))[1] AS matched
    FROM pooled, rules
)
SELECT is_train, passenger_id, CASE survived WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS survived, pclass,
       CASE WHEN matched IS NULL THEN name
            WHEN matched IN ('Mrs', 'Mme', 'Countess') THEN 'Mrs'
            WHEN matched IN ('Miss', 'Ms', 'Mlle') THEN 'Miss'
            WHEN matched = 'Master' THEN 'Master'
            ELSE 'Mr' END AS title,
       sex, (age - age_mean) / age_sd AS age_z, sibsp, parch, (fare - fare_mean) / fare_sd AS fare_z,
       coalesce(nullif(left(cabin, 1), ''), 'None') AS deck, embarked
FROM matches, scales
