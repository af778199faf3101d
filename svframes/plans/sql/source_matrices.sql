-- uses: repeat_entries
SELECT hit_source AS file_name, dense_rank() OVER (ORDER BY marker, ref_allele, chrom, pos, alt_allele) AS line_no,
    1 AS column_no, chrom, pos, marker, ref_allele, alt_allele, sample_name, max(gt) AS gt
FROM repeat_entries
GROUP BY hit_source, chrom, pos, marker, ref_allele, alt_allele, sample_name
