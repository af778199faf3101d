-- uses: chunk_contigs_fasta
SELECT line_no, chrom, pos, ref_allele, alt_allele, group_gt, samples, query_key, chunk_file, bit_score,
    query_match_start, query_match_end, repeat_name, repeat_class
FROM (FROM sv_contigs WHERE COLUMNS(*) IS NOT NULL)
JOIN chunk_contigs_fasta USING (chrom, pos, ref_allele, alt_allele)
JOIN repeat_hits USING (query_key)
