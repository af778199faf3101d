SELECT query_key, chrom, pos, end_pos, svtype, ref_allele, alt_allele, gt_ft, samples, chunk_file, bit_score,
    query_match_start, query_match_end, repeat_name, repeat_class
FROM (FROM refseq_calls WHERE COLUMNS(*) IS NOT NULL)
JOIN repeat_hits ON query_key = concat(chrom, '-', pos, '-', end_pos, '_', svtype)
