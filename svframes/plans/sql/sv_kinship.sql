-- uses: site_allele_frequencies
WITH centred AS (
    SELECT site_id, sample_name, af, coalesce(dosage - 2 * af, 0) AS w
    FROM (SELECT site_id, af FROM site_allele_frequencies WHERE af > 0 AND af < 1)
    CROSS JOIN (SELECT DISTINCT sample_name FROM recall_records)
    LEFT JOIN recall_records USING (site_id, sample_name)
)
SELECT a.sample_name AS sample_i, b.sample_name AS sample_j, sum(a.w * b.w) / sum(2 * a.af * (1 - a.af)) AS kinship
FROM centred a JOIN centred b USING (site_id)
GROUP BY ALL
