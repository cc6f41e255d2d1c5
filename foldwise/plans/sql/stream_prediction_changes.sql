-- Each passenger's two newest predictions.
SELECT passenger_id, run_name AS last_run, survived AS last_prediction,
       lag(run_name) OVER history AS previous_run, lag(survived) OVER history AS previous_prediction,
       survived <> previous_prediction AS changed
FROM (SELECT DISTINCT * FROM past_submissions WHERE survived IS NOT NULL)
WINDOW history AS (PARTITION BY passenger_id ORDER BY written_at, run_name)
QUALIFY lead(run_name) OVER history IS NULL
