-- uses: distinct_calls, load_gene_dictionary
SELECT payload AS gene_id, coalesce(gene_name, payload) AS gene_name, count(DISTINCT call_id) AS n_calls,
    count(DISTINCT sample_name) AS n_samples,
    count(DISTINCT sample_name) FILTER (svtype = 'DEL' AND gt = '1/1') AS n_hom_deleted
FROM (FROM feature_tracks WHERE track = 'exon' AND payload IS NOT NULL) f
LEFT JOIN (FROM distinct_calls WHERE filter_status = 'PASS' AND NOT oversize AND carrier) c
    ON c.chrom = if(f.end_pos > start_pos, f.chrom, NULL) AND start_pos < span_end AND f.end_pos >= span_start
LEFT JOIN load_gene_dictionary d ON d.gene_id = payload
GROUP BY ALL
