-- uses: distinct_calls
SELECT min(call_id) OVER (PARTITION BY chrom, pos, call_end, alt_allele) AS site_id,
    chrom, pos, call_end AS end_pos, alt_allele, sample_name, call_id, gt, dosage, carrier, oversize
FROM distinct_calls
WHERE call_set = 'recall'
QUALIFY call_id = max(call_id) OVER (PARTITION BY chrom, pos, call_end, alt_allele, sample_name)
