-- uses: distinct_calls
SELECT s.chrom, span_start, span_end, coalesce(f.track, '') AS track, count(feature_id) AS n_features,
    string_agg(coalesce(payload, '.'), ',' ORDER BY start_pos, feature_id) FILTER (feature_id IS NOT NULL) AS payloads,
    string_agg(coalesce(tf_id, '.'), ',' ORDER BY start_pos, feature_id) FILTER (f.track = 'tf_site') AS tf_ids,
    string_agg(coalesce(tf_name, '.'), ',' ORDER BY start_pos, feature_id) FILTER (f.track = 'tf_site') AS tf_names
FROM (SELECT DISTINCT chrom, span_start, span_end FROM distinct_calls WHERE filter_status = 'PASS' AND NOT oversize) s
LEFT JOIN (FROM feature_tracks WHERE end_pos > start_pos AND track <> 'gene') f
    ON f.chrom = s.chrom AND start_pos < span_end AND end_pos >= span_start
GROUP BY s.chrom, span_start, span_end, f.track
