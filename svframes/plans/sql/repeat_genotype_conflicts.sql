-- uses: repeat_entries
SELECT hit_source, marker, ref_allele, sample_name, count(DISTINCT gt) AS n_genotypes,
    string_agg(DISTINCT gt, ',' ORDER BY gt) AS genotypes
FROM repeat_entries
GROUP BY ALL
HAVING n_genotypes > 1
