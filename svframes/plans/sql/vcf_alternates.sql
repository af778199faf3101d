-- uses: read_vcf_records
SELECT file_name, line_no,
    CASE WHEN NOT (regexp_full_match(ref_allele, '[ACGTacgt]+') AND regexp_full_match(alt, '[ACGTacgt]+'))
        OR upper(alt) = upper(ref_allele) THEN 'other'
        WHEN length(alt) <> length(ref_allele) THEN 'indel'
        WHEN length(alt) = 1 THEN 'snp' ELSE 'mnp' END AS kind
FROM (SELECT *, unnest(string_split(alt_allele, ',')) AS alt FROM read_vcf_records)
