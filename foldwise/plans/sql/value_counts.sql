-- Every value of each category, ranked by frequency.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), cells AS (
    SELECT is_train, unnest(['sex', 'ticket', 'cabin', 'embarked']) AS column_name,
           unnest([sex, ticket, cabin, embarked]) AS value
    FROM pooled
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST) AS rank_no,
       value, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test
FROM cells
GROUP BY column_name, value
