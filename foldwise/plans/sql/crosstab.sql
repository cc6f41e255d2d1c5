-- Passengers and survivors for every deck and port.
WITH people AS (
    SELECT coalesce(nullif(left(cabin, 1), ''), 'None') AS deck, coalesce(nullif(embarked, ''), 'None') AS port,
           survived
    FROM passengers_train
)
SELECT deck, port, count(survived) AS n, count(*) FILTER (survived = 1) AS n_survived, deck_total, port_total
FROM (SELECT deck, count(*) AS deck_total FROM people GROUP BY deck)
    JOIN (SELECT port, count(*) AS port_total FROM people GROUP BY port) ON true
    LEFT JOIN people USING (deck, port)
GROUP BY ALL
