-- Gaps filled from the five nearest complete rows, by comparing every two rows.
WITH scaled AS (
    SELECT passenger_id, age AS own_age, fare AS own_fare,
           COLUMNS('^(pclass|age|sibsp|parch|fare)$')
               / coalesce(nullif(stddev_samp(COLUMNS('^(pclass|age|sibsp|parch|fare)$')) OVER (), 0), 1)
    FROM passengers_train
), pairs AS NOT MATERIALIZED (
    SELECT q.passenger_id, d.own_age, d.own_fare,
           sqrt((q.pclass - d.pclass) ** 2 + (q.sibsp - d.sibsp) ** 2 + (q.parch - d.parch) ** 2
                + coalesce(q.age - d.age, 0) ** 2 + coalesce(q.fare - d.fare, 0) ** 2) AS distance
    FROM scaled AS q, scaled AS d
    WHERE q.age + q.fare IS NULL AND d.age + d.fare IS NOT NULL
), reach AS (
    SELECT passenger_id, list_max(min(distance, 5)) AS fifth FROM pairs GROUP BY passenger_id
), means AS (
    SELECT passenger_id, avg(own_age) AS mean_age, avg(own_fare) AS mean_fare, count(*) AS n
    FROM pairs JOIN reach USING (passenger_id)
    WHERE distance <= fifth + 1e-9
    GROUP BY passenger_id
)
SELECT passenger_id, coalesce(age, mean_age) AS age, coalesce(fare, mean_fare) AS fare, coalesce(n, 0) AS n_neighbours
FROM passengers_train LEFT JOIN means USING (passenger_id)
