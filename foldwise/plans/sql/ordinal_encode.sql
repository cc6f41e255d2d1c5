-- Each text value's place among its column's levels.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
)
SELECT is_train, passenger_id,
       if(sex IS NULL, NULL, dense_rank() OVER (ORDER BY sex NULLS LAST)) AS sex_code,
       if(ticket IS NULL, NULL, dense_rank() OVER (ORDER BY ticket NULLS LAST)) AS ticket_code,
       if(cabin IS NULL, NULL, dense_rank() OVER (ORDER BY cabin NULLS LAST)) AS cabin_code,
       if(embarked IS NULL, NULL, dense_rank() OVER (ORDER BY embarked NULLS LAST)) AS embarked_code
FROM pooled
