-- uses: distinct_calls
SELECT call_id, sample_name, if(call_set = 'manta', 'manta', 'smoove') AS caller, chrom, pos, end_pos, svtype, gt,
    if(call_set = 'manta', ft, 'PASS') AS ft
FROM distinct_calls
WHERE filter_status = 'PASS' AND NOT oversize AND (call_set = 'manta' OR (call_set = 'recall' AND call_end >= pos))
