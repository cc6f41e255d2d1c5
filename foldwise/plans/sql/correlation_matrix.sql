-- Pearson correlation of every two numeric columns.
WITH cells AS (
    SELECT passenger_id, unnest(['survived', 'pclass', 'female', 'age', 'sibsp', 'parch', 'fare']) AS feature,
           unnest([survived, pclass, (sex = 'female')::INT, age, sibsp, parch, fare]) AS x
    FROM passengers_train
)
SELECT a.feature AS column_a, b.feature AS column_b, count(a.x + b.x) AS n,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM cells AS a JOIN cells AS b USING (passenger_id)
GROUP BY ALL
