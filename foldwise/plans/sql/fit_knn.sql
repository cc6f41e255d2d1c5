-- The votes of the nearest training rows, by comparing every test row with every training row.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), complete AS (
    SELECT *, (sex = 'female')::INT AS female FROM pooled WHERE age + fare IS NOT NULL
), scales AS (
    SELECT [stddev_samp(pclass), stddev_samp(female), stddev_samp(age), stddev_samp(sibsp), stddev_samp(parch),
            stddev_samp(fare)] AS sd
    FROM complete
    WHERE is_train
), places AS MATERIALIZED (
    SELECT is_train, passenger_id, survived,
           list_transform([pclass, female, age, sibsp, parch, fare],
                          lambda x, i: x / coalesce(nullif(sd[i], 0), 1)) AS place
    FROM complete, scales
), pairs AS NOT MATERIALIZED (
    SELECT q.passenger_id, d.survived, list_distance(q.place, d.place) AS distance
    FROM places AS q, places AS d
    WHERE d.is_train AND NOT q.is_train
), nearest AS (
    SELECT passenger_id, min(distance, 50) AS distances, list_max(distances) AS farthest
    FROM pairs
    GROUP BY passenger_id
), near AS MATERIALIZED (
    SELECT * FROM pairs JOIN nearest USING (passenger_id) WHERE distance <= farthest + 1e-9
)
SELECT passenger_id, k,
       count(*) FILTER (distance <= coalesce(distances[k], farthest) + 1e-9) AS n_neighbours,
       avg(survived) FILTER (distance <= coalesce(distances[k], farthest) + 1e-9) AS probability
FROM passengers_test LEFT JOIN near USING (passenger_id), unnest([20, 30, 40, 50]) AS sizes(k)
GROUP BY passenger_id, k
