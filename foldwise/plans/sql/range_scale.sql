-- Measures on their training range, and counts rebased to 1.
WITH pooled AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), bounds AS (
    SELECT min(age) AS age_lo, max(age) AS age_hi, min(fare) AS fare_lo, max(fare) AS fare_hi,
           min(sibsp) AS sibsp_lo, min(parch) AS parch_lo
    FROM passengers_train
)
SELECT is_train, passenger_id,
       if(age_hi = age_lo, 0 * age, (age - age_lo) / (age_hi - age_lo)) AS age_scaled,
       if(fare_hi = fare_lo, 0 * fare, (fare - fare_lo) / (fare_hi - fare_lo)) AS fare_scaled,
       sibsp - sibsp_lo + 1 AS sibsp_index, parch - parch_lo + 1 AS parch_index
FROM pooled, bounds
