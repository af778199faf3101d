-- uses: read_genotype_matrices
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (column_no, sample_name, gt) FROM read_genotype_matrices)
CROSS JOIN (SELECT DISTINCT sample_name FROM read_genotype_matrices)
LEFT JOIN (
    SELECT file_name, line_no, sample_name, first(gt ORDER BY column_no) AS gt FROM read_genotype_matrices GROUP BY ALL
) USING (file_name, line_no, sample_name)
