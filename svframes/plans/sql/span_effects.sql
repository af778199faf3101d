-- uses: distinct_calls
SELECT s.chrom, span_start, span_end,
    CASE WHEN bool_or(track = 'gene' AND start_pos + 1 >= span_start AND end_pos <= span_end) THEN 'whole_gene'
        WHEN bool_or(track = 'exon') THEN 'exon'
        WHEN bool_or(track = 'gene') THEN 'intron' END AS effect,
    CASE WHEN effect IN ('whole_gene', 'exon') THEN 'HIGH' WHEN effect = 'intron' THEN 'MODIFIER' END AS impact,
    string_agg(DISTINCT payload, '&' ORDER BY payload) FILTER (track = 'gene') AS gene_list
FROM (SELECT DISTINCT chrom, span_start, span_end FROM distinct_calls) s
LEFT JOIN (FROM feature_tracks WHERE end_pos > start_pos AND track IN ('gene', 'exon')) f
    ON f.chrom = s.chrom AND start_pos < span_end AND end_pos >= span_start
GROUP BY s.chrom, span_start, span_end
