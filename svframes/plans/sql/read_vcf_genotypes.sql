-- uses: vcf_fields
WITH cells AS (
    SELECT file_name, line_no, generate_subscripts(f[10:], 1)::INT AS column_no, f[1] AS chrom, f[2]::BIGINT AS pos,
        unnest(titles[10:]) AS sample_name, string_split(f[9], ':') AS keys, string_split(unnest(f[10:]), ':') AS parts
    FROM vcf_fields
)
SELECT * EXCLUDE (keys, parts), parts[list_position(keys, 'GT')] AS gt,
    nullif(parts[list_position(keys, 'FT')], '.') AS ft,
    try_cast(regexp_extract(parts[list_position(keys, 'DP')], '^[0-9]{1,18}$') AS BIGINT) AS read_depth
FROM cells
