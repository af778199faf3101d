-- uses: recall_records
SELECT chrom, pos, end_pos, alt_allele, string_agg(coalesce(gt, './.'), ',' ORDER BY sample_name) AS genotypes,
    count(*) - count(call_id) AS n_absent, bool_or(oversize) AS oversize
FROM (SELECT DISTINCT chrom, pos, end_pos, alt_allele FROM recall_records)
CROSS JOIN (SELECT DISTINCT sample_name FROM recall_records)
LEFT JOIN recall_records USING (chrom, pos, end_pos, alt_allele, sample_name)
GROUP BY ALL
