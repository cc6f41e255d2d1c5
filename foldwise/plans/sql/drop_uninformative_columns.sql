-- Which numbers and dummies vary enough to keep, judged on the full dummy table.
WITH people AS (
    SELECT *, ['sex=' || sex, 'deck=' || coalesce(nullif(left(cabin, 1), ''), 'None'),
               'embarked=' || coalesce(nullif(embarked, ''), 'None')] AS levels
    FROM passengers_train
), cells AS (
    SELECT survived, unnest(['pclass', 'age', 'sibsp', 'parch', 'fare']) AS feature,
           unnest([pclass, age, sibsp, parch, fare]) AS x
    FROM people
    UNION ALL
    SELECT survived, level, list_contains(levels, level)::INT
    FROM people, (SELECT DISTINCT unnest(levels) AS level FROM people)
), frequencies AS (
    SELECT feature, max(n, 2) AS top FROM (SELECT feature, count(x) AS n FROM cells GROUP BY feature, x) GROUP BY ALL
), classes AS (
    SELECT feature, min(n) < 2 AS class_constant
    FROM (SELECT feature, count(DISTINCT x) AS n FROM cells GROUP BY feature, survived)
    GROUP BY ALL
), sizes AS (
    SELECT feature, count(DISTINCT x) AS n_distinct, count(*) AS n_rows FROM cells GROUP BY feature
)
SELECT feature, n_distinct < 2 AS is_constant,
       is_constant OR (top[1] > 19 * top[2] AND 10 * n_distinct <= n_rows) AS near_zero,
       class_constant, NOT (near_zero OR class_constant) AS kept
FROM sizes JOIN frequencies USING (feature) JOIN classes USING (feature)
