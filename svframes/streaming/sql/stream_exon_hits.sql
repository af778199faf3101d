-- uses: distinct_calls, load_gene_dictionary
SELECT call_id, payload AS gene_id, coalesce(gene_name, payload) AS gene_name, sample_name, svtype, count(*) AS n_exons
FROM distinct_calls c
JOIN feature_tracks f ON f.chrom = c.chrom AND start_pos < span_end AND f.end_pos >= span_start
LEFT JOIN load_gene_dictionary d ON d.gene_id = payload
WHERE filter_status = 'PASS' AND gt = '1/1' AND NOT oversize
    AND track = 'exon' AND payload IS NOT NULL AND f.end_pos > start_pos
GROUP BY ALL
