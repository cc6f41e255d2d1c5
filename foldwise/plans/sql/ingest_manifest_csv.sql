-- Every delivered line with its status and, if it is valid, its typed fields.
WITH lines AS (
    SELECT DISTINCT file_id, line_no, sent_at, layout = 'train' AS labelled, regexp_replace(line, '\r$', '') AS text
    FROM manifest_lines
), split AS (
    SELECT *,
           regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           list_transform(
               regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'NA')
           ) AS given,
           if(labelled, given, [given[1], NULL] || given[2:]) AS f
    FROM lines
    WHERE line_no <> 1 AND text <> ''
), judged AS (
    SELECT *,
           CASE WHEN NOT well_quoted OR len(f) <> 12 THEN 'bad_shape'
                WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR (f[1] IS NOT NULL AND try_cast(f[1] AS BIGINT) IS NULL)
                  OR len(list_filter([f[2], f[3], f[7], f[8]], lambda x: x IS NOT NULL
                         AND NOT (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INT) IS NOT NULL))) > 0
                  OR len(list_filter([f[6], f[10]], lambda x: x IS NOT NULL
                         AND NOT (regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
                                  AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)))) > 0 THEN 'bad_number'
                WHEN f[1] IS NULL THEN 'no_id'
                WHEN labelled AND coalesce(try_cast(f[2] AS INT), 2) NOT IN (0, 1) THEN 'bad_label'
                ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS v
    FROM split
), parsed AS (
    SELECT file_id, line_no, status, v[1]::BIGINT AS passenger_id, v[2]::INT AS survived, v[3]::INT AS pclass,
           v[4] AS name, v[5] AS sex, v[6]::DOUBLE AS age, v[7]::INT AS sibsp, v[8]::INT AS parch, v[9] AS ticket,
           v[10]::DOUBLE AS fare, v[11] AS cabin, v[12] AS embarked, sent_at
    FROM judged
)
SELECT * EXCLUDE (sent_at) FROM parsed
