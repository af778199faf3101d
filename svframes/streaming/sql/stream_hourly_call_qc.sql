-- uses: distinct_calls
SELECT to_timestamp(floor(epoch(called_at) / 3600) * 3600) AS hour_start, call_set, count(*) AS n_calls,
    count(*) FILTER (filter_status = 'PASS') AS n_pass, count(*) FILTER (oversize) AS n_oversize,
    count(*) FILTER (end_pos < pos) AS n_reversed, count(*) FILTER (gt IS NULL OR contains(gt, '.')) AS n_missing_gt
FROM distinct_calls
GROUP BY ALL
