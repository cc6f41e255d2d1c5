-- Gaps filled with training medians and constants.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
),
medians AS (SELECT median(age) AS age, median(fare) AS fare FROM passengers_train)
SELECT is_train, passenger_id, coalesce(p.age, m.age) AS age, coalesce(p.fare, m.fare) AS fare,
       if(p.cabin <> '', p.cabin, 'None') AS cabin, if(p.embarked <> '', p.embarked, 'S') AS embarked,
       (p.age IS NULL AND m.age IS NOT NULL)::INT + (p.fare IS NULL AND m.fare IS NOT NULL)::INT
           + if(p.cabin <> '', 0, 1) + if(p.embarked <> '', 0, 1) AS filled
FROM pooled AS p, medians AS m
