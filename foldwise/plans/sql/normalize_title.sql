-- Titles by whole words and by substrings.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), rules AS (
    SELECT ['Mr', 'Mrs', 'Mme', 'Miss', 'Ms', 'Mlle', 'Capt', 'Major', 'Col', 'Master', 'Rev', 'Dr', 'Don',
            'Countess', 'Jonkheer'] AS patterns
), matches AS (
    SELECT *, regexp_extract_all(name, '\pL+') AS words,
           list_filter(patterns, lambda p: list_contains(words, p))[1] AS matched,
           list_filter(patterns, lambda p: contains(name, p))[1] AS contained
    FROM pooled, rules
)
SELECT is_train, passenger_id, matched,
       CASE WHEN matched IS NULL THEN name
            WHEN matched IN ('Mrs', 'Mme', 'Countess') THEN 'Mrs'
            WHEN matched IN ('Miss', 'Ms', 'Mlle') THEN 'Miss'
            WHEN matched = 'Master' THEN 'Master'
            ELSE 'Mr' END AS title,
       CASE WHEN contained IS NULL THEN name
            WHEN contained IN ('Mrs', 'Mme', 'Countess') THEN 'Mrs'
            WHEN contained IN ('Miss', 'Ms', 'Mlle') THEN 'Miss'
            WHEN contained = 'Master' THEN 'Master'
            ELSE 'Mr' END AS substring_title
FROM matches
