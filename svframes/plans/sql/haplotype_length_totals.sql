-- uses: haplotype_runs
SELECT chrom, haplotype, sum(hap_length)::BIGINT AS total_length, count(*) AS n_runs,
    count(DISTINCT isotype) AS n_isotypes, chrom_isotypes,
    row_number() OVER (PARTITION BY chrom ORDER BY total_length DESC, haplotype) = 1 AS is_swept_haplotype
FROM (SELECT *, count(DISTINCT isotype) OVER (PARTITION BY chrom) AS chrom_isotypes FROM haplotype_runs)
GROUP BY chrom, haplotype, chrom_isotypes
