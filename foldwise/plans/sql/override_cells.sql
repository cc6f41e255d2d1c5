-- Both tables after the latest valid correction of each cell.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), winners AS (
    SELECT *
    FROM cell_overrides
    WHERE column_name IN ('cabin', 'embarked')
       OR (column_name IN ('age', 'fare') AND coalesce(regexp_full_match(new_value, '-?[0-9]+(\.[0-9]+)?'), true))
    QUALIFY row_number() OVER (PARTITION BY passenger_id, column_name ORDER BY issued_at DESC, override_id DESC) = 1
), changes AS (
    SELECT passenger_id, map_from_entries(list((column_name, new_value))) AS cells, count(*) AS n
    FROM winners
    GROUP BY passenger_id
)
SELECT is_train, passenger_id,
       if(map_contains(cells, 'age'), cells['age']::DOUBLE, age) AS age,
       if(map_contains(cells, 'fare'), cells['fare']::DOUBLE, fare) AS fare,
       if(map_contains(cells, 'cabin'), cells['cabin'], cabin) AS cabin,
       if(map_contains(cells, 'embarked'), cells['embarked'], embarked) AS embarked,
       coalesce(n, 0)::INT AS overridden
FROM pooled LEFT JOIN changes USING (passenger_id)
