WITH lines AS (
    SELECT file_name, line_no, regexp_extract_all(line_text, '[^ \t]+') AS f FROM text_lines WHERE file_kind = 'gmatrix'
)
SELECT file_name, l.line_no, generate_subscripts(l.f[6:], 1)::INT AS column_no, l.f[1] AS chrom,
    try_cast(l.f[2] AS BIGINT) AS pos, l.f[3] AS marker, l.f[4] AS ref_allele, l.f[5] AS alt_allele,
    unnest(h.f[6:]) AS sample_name, nullif(unnest(l.f[6:]), 'NA') AS gt
FROM lines l JOIN lines h USING (file_name)
WHERE h.line_no = 1 AND l.line_no > 1 AND len(l.f) = len(h.f) AND regexp_full_match(l.f[2], '[0-9]{1,18}')
