-- The template filled from the stopped run, and else from the accepted one.
WITH usable AS (
    SELECT * FROM past_submissions WHERE run_name IN ('run_2', 'run_4') AND survived IS NOT NULL
)
SELECT passenger_id, arg_max(usable.survived, run_name) AS survived, max(run_name) AS source_run
FROM submission_template LEFT JOIN usable USING (passenger_id)
GROUP BY passenger_id
