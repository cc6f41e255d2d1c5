-- Surnames, family sizes and the names of large families.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), sized AS (
    SELECT *, regexp_extract(name, '^[^,.]*') AS surname, pclass + sibsp AS family_size,
           sibsp + parch + 1 AS household_size
    FROM pooled
)
SELECT is_train, passenger_id, surname, family_size, if(family_size > 4, 'Large', 'Unknown') AS size_label,
       if(family_size > 4 AND count_if(family_size > 4) OVER namesakes >= 3, surname, 'Unknown') AS family_name,
       household_size,
       if(household_size > 4 AND count_if(household_size > 4) OVER namesakes >= 3, surname, 'Unknown') AS household_name
FROM sized
WINDOW namesakes AS (PARTITION BY surname)
