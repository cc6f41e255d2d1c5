-- Training and test rows joined on all shared features, null matching null.
WITH train AS (
    SELECT passenger_id AS train_id, survived,
           struct_pack(pclass, name, sex, age, sibsp, parch, fare, deck := left(cabin, 1), embarked) AS person
    FROM passengers_train
), test AS (
    SELECT passenger_id AS test_id,
           struct_pack(pclass, name, sex, age, sibsp, parch, fare, deck := left(cabin, 1), embarked) AS person
    FROM passengers_test
)
SELECT train_id, test_id, survived, unnest(coalesce(train.person, test.person))
FROM train FULL JOIN test ON train.person IS NOT DISTINCT FROM test.person
