-- uses: ibd_haplotypes
WITH marked AS (
    SELECT *, row_number() OVER along = 1 OR haplotype IS DISTINCT FROM lag(haplotype) OVER along AS opens
    FROM ibd_haplotypes
    WINDOW along AS (PARTITION BY chrom, isotype ORDER BY start_pos)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY chrom, isotype ORDER BY start_pos) AS run_no FROM marked
)
SELECT chrom, isotype, run_no, haplotype, min(start_pos) AS start_pos, max(stop_pos) AS stop_pos,
    max(stop_pos) - min(start_pos) AS hap_length
FROM numbered
WHERE haplotype IS NOT NULL
GROUP BY ALL
