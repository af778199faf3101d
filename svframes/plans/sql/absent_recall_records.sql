-- uses: recall_records
SELECT chrom, pos, end_pos, alt_allele, unnest((SELECT list(DISTINCT sample_name) FROM recall_records)) AS sample_name
FROM (SELECT DISTINCT chrom, pos, end_pos, alt_allele FROM recall_records)
EXCEPT
SELECT chrom, pos, end_pos, alt_allele, sample_name FROM recall_records
