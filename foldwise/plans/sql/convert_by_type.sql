-- Both passenger tables as whole numbers: doubles truncated, and texts replaced by their place among the distinct ones.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
),
named AS (SELECT *, regexp_extract(name, '^[^,.]*') AS surname FROM pooled)
SELECT is_train, passenger_id, survived, pclass,
       if(n.name IS NULL, NULL, dense_rank() OVER (ORDER BY n.name)) AS name,
       if(n.surname IS NULL, NULL, dense_rank() OVER (ORDER BY n.surname)) AS surname,
       if(n.sex IS NULL, NULL, dense_rank() OVER (ORDER BY n.sex)) AS sex,
       try_cast(trunc(n.age) AS BIGINT) AS age, sibsp, parch, try_cast(trunc(n.fare) AS BIGINT) AS fare,
       if(n.cabin IS NULL, NULL, dense_rank() OVER (ORDER BY n.cabin)) AS cabin,
       if(n.embarked IS NULL, NULL, dense_rank() OVER (ORDER BY n.embarked)) AS embarked
FROM named AS n
