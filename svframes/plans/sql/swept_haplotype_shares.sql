-- uses: haplotype_length_totals
WITH carried AS (
    SELECT chrom, isotype, t.haplotype AS swept_haplotype,
        sum(if(r.haplotype = t.haplotype, hap_length, 0))::BIGINT AS swept_length,
        max(if(r.haplotype = t.haplotype, hap_length, 0)) AS longest
    FROM haplotype_runs r JOIN haplotype_length_totals t USING (chrom)
    WHERE is_swept_haplotype
    GROUP BY ALL
)
SELECT * EXCLUDE (longest), swept_length / max(swept_length) OVER (PARTITION BY chrom) AS hap_share,
    hap_share > 0.03 AND longest > 100000 AS is_swept,
    row_number() OVER (PARTITION BY chrom ORDER BY swept_length DESC, isotype) AS share_rank
FROM carried
