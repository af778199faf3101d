-- uses: recall_records
SELECT a.site_id AS site_a, b.site_id AS site_b, chrom, abs(a.pos - b.pos) AS distance, count(*) AS n_samples,
    pow(corr(a.dosage, b.dosage), 2) AS r2
FROM recall_records a JOIN recall_records b USING (chrom, sample_name)
WHERE a.site_id < b.site_id AND b.pos BETWEEN a.pos - 100000 AND a.pos + 100000 AND a.dosage + b.dosage IS NOT NULL
GROUP BY ALL
HAVING min(a.dosage) < max(a.dosage) AND min(b.dosage) < max(b.dosage)
