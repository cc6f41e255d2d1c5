-- The non-zero cells of the numbers and of the dummies of the training levels.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), categories AS (
    SELECT is_train, passenger_id, unnest([1, 2, 3]) AS position,
           unnest(['sex=' || sex, 'deck=' || coalesce(nullif(left(cabin, 1), ''), 'None'),
                   'embarked=' || coalesce(nullif(embarked, ''), 'S')]) AS feature
    FROM pooled
), later_levels AS (
    SELECT position, feature
    FROM (SELECT DISTINCT position, feature FROM categories WHERE is_train)
    QUALIFY row_number() OVER (PARTITION BY position ORDER BY feature) > 1
), dummies AS (
    SELECT feature, (5 + row_number() OVER (ORDER BY position, feature))::INT AS column_no FROM later_levels
), numbers AS (
    SELECT is_train, passenger_id, unnest([1, 2, 3, 4, 5]) AS column_no,
           unnest(['pclass', 'age', 'sibsp', 'parch', 'fare']) AS feature,
           unnest([pclass, age, sibsp, parch, fare]) AS value
    FROM pooled
)
SELECT * FROM numbers WHERE value IS DISTINCT FROM 0
UNION ALL
SELECT is_train, passenger_id, column_no, feature, 1 FROM categories JOIN dummies USING (feature)
