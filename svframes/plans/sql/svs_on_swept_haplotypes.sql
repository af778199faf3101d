-- uses: recall_records, haplotype_length_totals
WITH swept AS (
    FROM haplotype_runs JOIN haplotype_length_totals USING (chrom, haplotype) WHERE is_swept_haplotype
)
SELECT site_id, r.chrom, pos, count(isotype) AS n_on, count(isotype) FILTER (dosage > 0) AS carriers_on,
    count(*) - n_on AS n_off, count(*) FILTER (dosage > 0) - carriers_on AS carriers_off,
    carriers_on / nullif(n_on, 0) - carriers_off / nullif(n_off, 0) AS carrier_gap
FROM recall_records r
LEFT JOIN swept s ON s.chrom = r.chrom AND isotype = sample_name AND start_pos <= pos AND pos < stop_pos
WHERE dosage IS NOT NULL AND sample_name IN (SELECT isotype FROM haplotype_runs)
GROUP BY site_id, r.chrom, pos
