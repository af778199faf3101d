-- uses: vcf_fields
WITH items AS (
    SELECT *, [nullif(nullif(regexp_extract(f[8], '(?:^|;)' || key || '=([^;]*)', 1), ''), '.')
        FOR key IN ['SVTYPE', 'END', 'SVLEN', 'ANN']] AS info
    FROM vcf_fields
)
SELECT file_name, line_no, f[1] AS chrom, f[2]::BIGINT AS pos, nullif(f[3], '.') AS variant_id, f[4] AS ref_allele,
    nullif(f[5], '.') AS alt_allele, if(regexp_full_match(f[6], '[0-9]+(\.[0-9]+)?'), try_cast(f[6] AS DOUBLE),
        NULL) AS qual,
    nullif(f[7], '.') AS filter_status, info[1] AS svtype,
    if(regexp_full_match(info[2], '[0-9]{1,18}'), try_cast(info[2] AS BIGINT), NULL) AS end_pos,
    list_max([abs(try_cast(piece AS BIGINT)) FOR piece IN string_split(info[3], ',')
        IF regexp_full_match(piece, '-?[0-9]{1,18}')]) AS sv_size,
    info[4] AS ann, list_contains(string_split(f[8], ';'), 'IMPRECISE') AS imprecise
FROM items
