-- uses: distinct_calls
SELECT sample_name, call_set, chrom, pos, call_end AS end_pos, alt_allele, call_id, gt, filter_status, called_at,
    min(called_at) OVER own AS first_called_at
FROM distinct_calls
WINDOW own AS (PARTITION BY sample_name, call_set, chrom, pos, call_end, alt_allele)
QUALIFY call_id = max(call_id) OVER own
