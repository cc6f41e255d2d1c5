WITH people AS (
    SELECT is_train, passenger_id, nullif(ticket, '') AS ticket, fare, nullif(embarked, '') AS embarked
    FROM (
        SELECT true AS is_train, * FROM passengers_train
        UNION ALL BY NAME
        SELECT false AS is_train, * FROM passengers_test
    )
), tickets AS (
    SELECT ticket,
           CASE count(DISTINCT fare) WHEN 1 THEN any_value(fare) END AS agreed_fare,
           CASE count(DISTINCT embarked) WHEN 1 THEN any_value(embarked) END AS agreed_port
    FROM people GROUP BY ticket
)
SELECT is_train, passenger_id, coalesce(fare, agreed_fare) AS fare, coalesce(embarked, agreed_port) AS embarked,
       (people.fare IS NULL AND agreed_fare IS NOT NULL)::INT
       + (people.embarked IS NULL AND agreed_port IS NOT NULL)::INT AS filled
FROM people LEFT JOIN tickets USING (ticket)
