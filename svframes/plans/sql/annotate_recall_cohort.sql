-- uses: paste_recall_square, span_effects
WITH counts AS (
    SELECT chrom, pos, end_pos, alt_allele, count(*) FILTER (try_cast(piece AS BIGINT) > 0) AS ac, count(*) AS an
    FROM (SELECT *, unnest(regexp_split_to_array(gt, '[/|]')) AS piece FROM recall_records)
    WHERE regexp_full_match(piece, '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT counts.*, genotypes, effect, impact, gene_list
FROM counts
JOIN paste_recall_square USING (chrom, pos, end_pos, alt_allele)
JOIN span_effects e ON e.chrom = counts.chrom AND span_start = pos AND span_end = end_pos
WHERE ac > 0
