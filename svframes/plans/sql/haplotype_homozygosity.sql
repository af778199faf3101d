-- uses: segment_haplotype_frequencies
SELECT chrom, start_pos, stop_pos, count(*) AS n_groups, sum(frequency * frequency) AS homozygosity
FROM segment_haplotype_frequencies
GROUP BY ALL
