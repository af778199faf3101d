-- uses: clean_sample_beds
SELECT sample_name, chrom, svtype_clean, high_eff, count(*) AS n_svs, min(sv_size) AS min_size,
    max(sv_size) AS max_size, sum(sv_size)::BIGINT AS total_size
FROM (SELECT DISTINCT * EXCLUDE (gene_id) FROM clean_sample_beds WHERE sv_size < 100000)
GROUP BY ALL
