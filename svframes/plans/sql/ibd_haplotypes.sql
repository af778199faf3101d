-- uses: strain_sharing_rank
WITH named AS (
    SELECT *, if(n_strains > 1, arg_min(strain, sharing_rank) OVER own, NULL) AS haplotype,
        if(n_strains > 1, min(sharing_rank) OVER own, NULL) AS haplotype_rank
    FROM segment_members JOIN strain_sharing_rank USING (strain)
    WINDOW own AS (PARTITION BY chrom, start_pos, first_strain)
)
SELECT chrom, start_pos, stop_pos, strain AS isotype, haplotype,
    count(*) OVER (PARTITION BY chrom, start_pos, haplotype) AS hap_count, sharing_rank AS isotype_rank, haplotype_rank
FROM named
