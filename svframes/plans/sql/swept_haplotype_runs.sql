-- uses: haplotype_runs, strain_sharing_rank, swept_haplotype_shares
SELECT r.*, own.sharing_rank AS isotype_rank, named.sharing_rank AS haplotype_rank, swept_haplotype, hap_share,
    share_rank, haplotype = swept_haplotype AND hap_length > 100000 AND hap_share > 0.03 AS is_swept_run
FROM haplotype_runs r
JOIN swept_haplotype_shares USING (chrom, isotype)
JOIN strain_sharing_rank own ON own.strain = r.isotype
JOIN strain_sharing_rank named ON named.strain = r.haplotype
