-- uses: pairwise_snp_discordance, vcf_summary_stats
SELECT *, (n_compared - discordance) / n_compared AS concordance,
    if(discordance > 0 OR n_compared >= 1429, 10000 * discordance < 7 * n_compared, NULL) AS same_isotype
FROM (
    SELECT * EXCLUDE (concordance), (SELECT sum(n_snps) FROM vcf_summary_stats)::BIGINT AS n_sites
    FROM pairwise_snp_discordance
)
