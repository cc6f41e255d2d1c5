-- Gaps, distinct values, range and mean of every training column.
WITH cells AS (
    SELECT *,
           CASE WHEN column_name IN ('age', 'fare') THEN 'double'
                WHEN column_name IN ('name', 'sex', 'ticket', 'cabin', 'embarked') THEN 'text'
                ELSE 'integer' END AS kind,
           if(kind = 'text', NULL, value)::DOUBLE AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM passengers_train)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, kind, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       if(kind = 'double', count(DISTINCT number), count(DISTINCT value)) AS n_distinct,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean, stddev_samp(number) AS sd
FROM cells
GROUP BY column_name, kind
