-- uses: read_vcf_records
SELECT file_name, line_no, generate_subscripts(string_split(ann, ','), 1)::INT AS entry_no, chrom, pos,
    string_split(unnest(string_split(ann, ',')), '|') AS f
FROM read_vcf_records
