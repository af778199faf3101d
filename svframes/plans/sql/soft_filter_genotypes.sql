-- uses: distinct_calls
SELECT call_id, sample_name, gt, coalesce(filter_status, 'PASS') AS ft,
    CASE WHEN filter_status <> 'PASS' THEN NULL WHEN gt = './.' THEN '0/0' ELSE gt END AS masked_gt
FROM distinct_calls
WHERE call_set = 'recall'
