-- uses: distinct_calls
WITH gaps AS (
    SELECT sample_name, call_set, called_at,
        epoch_us(called_at) - lag(epoch_us(called_at))
            OVER (PARTITION BY sample_name, call_set ORDER BY called_at) AS gap
    FROM distinct_calls
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000000)
        OVER (PARTITION BY sample_name, call_set ORDER BY called_at) AS session_no
    FROM gaps
)
SELECT sample_name, call_set, min(called_at) AS first_at, max(called_at) AS last_at, count(*) AS n_calls
FROM numbered
GROUP BY sample_name, call_set, session_no
