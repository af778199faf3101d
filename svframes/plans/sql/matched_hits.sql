-- uses: join_contig_hits, join_refseq_hits
SELECT 'contig' AS hit_source, * FROM join_contig_hits
UNION ALL BY NAME
SELECT 'refseq' AS hit_source, * FROM join_refseq_hits
