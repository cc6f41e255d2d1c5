-- Runs with their classes swapped back where they mostly contradict the accepted run.
WITH runs AS (
    SELECT DISTINCT * FROM past_submissions
), judged AS (
    SELECT own.*, coalesce(avg((own.survived <> accepted.survived)::INT) OVER run > 0.5, false) AS flipped
    FROM runs AS own LEFT JOIN (SELECT * FROM runs WHERE run_name = 'run_2') AS accepted USING (passenger_id)
    WHERE own.run_name <> 'run_2'
    WINDOW run AS (PARTITION BY own.run_name)
)
SELECT run_name, passenger_id, if(flipped, 1 - survived, survived) AS survived, flipped FROM judged
