-- uses: manta_genotypes as read_vcf_genotypes, vcf_sample_stats
SELECT * EXCLUDE (mean_depth) FROM vcf_sample_stats
