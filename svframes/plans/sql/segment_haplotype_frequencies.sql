-- uses: segment_members
SELECT DISTINCT chrom, start_pos, stop_pos, first_strain, n_strains,
    n_strains / count(*) OVER (PARTITION BY chrom, start_pos) AS frequency
FROM segment_members
