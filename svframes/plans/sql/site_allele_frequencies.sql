-- uses: recall_records
SELECT site_id, chrom, pos, end_pos, alt_allele, count(*) FILTER (dosage = 0) AS n_hom_ref,
    count(*) FILTER (dosage = 1) AS n_het, count(*) FILTER (dosage = 2) AS n_hom_alt,
    count(dosage) / (SELECT count(DISTINCT sample_name) FROM recall_records) AS call_rate,
    sum(dosage) / (2 * count(dosage)) AS af,
    if(af > 0 AND af < 1, 1 - (n_het / count(dosage)) / (2 * af * (1 - af)), NULL) AS inbreeding
FROM recall_records
GROUP BY site_id, chrom, pos, end_pos, alt_allele
