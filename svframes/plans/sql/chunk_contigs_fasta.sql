SELECT chrom, pos, ref_allele, alt_allele, concat(min(line_no), '-', max(line_no)) AS contig_range,
    concat('CONTIGS=', contig_range, '=', chrom, '_', pos) AS query_key,
    coalesce(first(contig ORDER BY line_no), 'NA') AS contig,
    (ntile(20) OVER (PARTITION BY chrom ORDER BY pos, min(line_no)))::INT AS chunk
FROM sv_contigs
GROUP BY chrom, pos, ref_allele, alt_allele
