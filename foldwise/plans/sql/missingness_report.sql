-- Gaps per column and rows per pattern of gaps.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), marked AS (
    SELECT is_train, count(*) OVER (PARTITION BY is_train) AS total,
           concat_ws(',', if(age IS NULL, 'age', NULL), if(ticket <> '', NULL, 'ticket'),
                     if(fare IS NULL, 'fare', NULL), if(cabin <> '', NULL, 'cabin'),
                     if(embarked <> '', NULL, 'embarked')) AS gaps
    FROM pooled
)
SELECT is_train, 'column' AS kind, item, count(*) FILTER (contains(gaps, item)) AS n, n / total AS share
FROM marked, unnest(['age', 'ticket', 'fare', 'cabin', 'embarked']) AS items(item)
GROUP BY is_train, item, total
UNION ALL
SELECT is_train, 'pattern', if(gaps = '', 'none', gaps), count(*), count(*) / total
FROM marked
GROUP BY is_train, gaps, total
