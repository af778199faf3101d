-- uses: caller_lines as text_lines, read_vcf_records
WITH cells AS (
    SELECT r.*, generate_subscripts(f[10:], 1)::INT AS column_no, unnest(titles[10:]) AS caller_label,
        string_split(f[9], ':') AS keys, string_split(unnest(f[10:]), ':') AS parts,
        regexp_extract(f[8], '(?:^|;)SUPP=([^;]*)', 1) AS support,
        string_split(split_part(coalesce(ann, '.'), ',', 1), '|') AS entry
    FROM read_vcf_records r JOIN vcf_fields USING (file_name, line_no)
)
SELECT file_name, line_no, column_no, chrom, pos AS start_pos, coalesce(end_pos, pos) AS end_pos,
    try_cast(regexp_extract(support, '^[0-9]{1,18}$') AS INT) AS supp, svtype,
    coalesce(parts[list_position(keys, 'ST')], '.') AS strand,
    coalesce(parts[list_position(keys, 'TY')], '.') AS svtype_caller,
    coalesce(parts[list_position(keys, 'CO')], '.') AS svpos_caller,
    caller_label, coalesce(parts[list_position(keys, 'GT')], '.') AS gt,
    entry[1] AS ann_allele, coalesce(entry[2], '') AS effect, coalesce(entry[3], '') AS impact,
    coalesce(entry[4], '') AS transcript, coalesce(entry[5], '') AS gene_id
FROM cells
