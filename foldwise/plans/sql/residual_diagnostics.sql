-- Residuals by fitted value, class, sex and age.
WITH scored AS (
    SELECT DISTINCT * FROM member_scores WHERE probability IS NOT NULL
), viewed AS (
    SELECT model, scored.survived - probability AS residual, unnest(['fitted', 'pclass', 'sex', 'age']) AS view_name,
           unnest([least(floor(10 * probability), 9)::BIGINT::VARCHAR, pclass::VARCHAR, sex,
                   coalesce(floor(age / 10)::BIGINT::VARCHAR, 'missing')]) AS bucket
    FROM scored JOIN passengers_train USING (passenger_id)
)
SELECT model, view_name, bucket, count(*) AS n, avg(residual) AS mean_residual, stddev_samp(residual) AS sd_residual
FROM viewed
GROUP BY ALL
