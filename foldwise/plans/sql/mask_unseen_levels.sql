-- Test rows without the values that no training row has.
WITH given AS (
    SELECT passenger_id, if(parch = 9, 6, parch) AS p, left(cabin, 1) AS d, embarked AS e, ticket AS t
    FROM passengers_test
), kept AS (
    SELECT *,
           if(p IN (SELECT parch FROM passengers_train), p, NULL) AS parch,
           if(d IN (SELECT left(cabin, 1) FROM passengers_train), d, NULL) AS deck,
           if(e IN (SELECT embarked FROM passengers_train), e, NULL) AS embarked,
           if(t IN (SELECT ticket FROM passengers_train), t, NULL) AS ticket
    FROM given
)
SELECT passenger_id, parch, deck, embarked, ticket,
       (p IS DISTINCT FROM parch)::INT + (d IS DISTINCT FROM deck)::INT
           + (e IS DISTINCT FROM embarked)::INT + (t IS DISTINCT FROM ticket)::INT AS masked
FROM kept
