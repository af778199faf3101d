-- uses: read_vcf_records
WITH placed AS (
    SELECT file_name, line_no, chrom, pos, coalesce(end_pos, pos + greatest(length(ref_allele), 1) - 1) AS last_pos
    FROM read_vcf_records
), labels AS (
    SELECT file_name, line_no, track, start_pos, feature_id,
        unnest(if(track = 'tf_site', [track, 'tf_id', 'tf_name'], [track])) AS key,
        unnest(if(track = 'tf_site', [payload, tf_id, tf_name], [payload])) AS label
    FROM placed p
    JOIN feature_tracks f
        ON f.chrom = p.chrom AND start_pos < greatest(pos, last_pos) AND end_pos >= least(pos, last_pos)
    WHERE track <> 'gene' AND end_pos > start_pos
), items AS (
    SELECT file_name, line_no, key, string_agg(coalesce(label, '.'), ',' ORDER BY start_pos, feature_id) AS labels
    FROM labels GROUP BY file_name, line_no, track, key
)
SELECT file_name, line_no,
    string_agg(array_to_string([
        text.replace('%', '%25').replace(';', '%3B').replace('=', '%3D')
            .replace(chr(9), '%09').replace(chr(13), '%0D').replace(chr(10), '%0A')
        FOR text IN [key, labels]], '='), ';' ORDER BY key, labels) FILTER (key IS NOT NULL) AS track_info
FROM placed LEFT JOIN items USING (file_name, line_no)
GROUP BY file_name, line_no
