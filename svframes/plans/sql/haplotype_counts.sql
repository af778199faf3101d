-- uses: ibd_haplotypes
SELECT chrom, start_pos, stop_pos, haplotype, count(*) AS hap_count FROM ibd_haplotypes GROUP BY ALL
