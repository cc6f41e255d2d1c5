-- How the predictions of every two runs differ.
WITH predicted AS (
    SELECT DISTINCT * FROM past_submissions WHERE survived IS NOT NULL
), sizes AS (
    SELECT run_name, count(*) AS n FROM predicted GROUP BY run_name
), shared AS (
    SELECT a.run_name AS first_run, b.run_name AS second_run, count(*) AS n,
           count(*) FILTER (a.survived = b.survived) AS same
    FROM predicted AS a JOIN predicted AS b USING (passenger_id)
    GROUP BY ALL
)
SELECT a.run_name AS old_run, b.run_name AS new_run, coalesce(same, 0) AS n_same,
       coalesce(shared.n - same, 0) AS n_changed, b.n - coalesce(shared.n, 0) AS n_added,
       a.n - coalesce(shared.n, 0) AS n_removed, same / shared.n AS agreement
FROM sizes AS a
    JOIN sizes AS b ON a.run_name < b.run_name
    LEFT JOIN shared ON first_run = a.run_name AND second_run = b.run_name
