-- uses: annotation_fields, load_gene_dictionary
SELECT file_name, line_no,
    string_agg(array_to_string(if(gene_id IS NULL, f, f[:3] || [gene_name] || f[5:]), '|'),
        ',' ORDER BY entry_no) AS ann,
    count(gene_id) AS n_renamed
FROM read_vcf_records
LEFT JOIN annotation_fields USING (file_name, line_no)
LEFT JOIN load_gene_dictionary ON gene_id = f[4]
GROUP BY file_name, line_no
