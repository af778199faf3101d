-- uses: contig_repeat_genotypes, refseq_repeat_genotypes
WITH cells AS (
    SELECT *, unnest(regexp_split_to_array(gt, '[/|]')) AS piece
    FROM (FROM contig_repeat_genotypes UNION ALL FROM refseq_repeat_genotypes)
), loads AS (
    SELECT sample_name, class_set, count(DISTINCT marker) AS n_markers,
        count(DISTINCT marker) FILTER (regexp_full_match(piece, '[0-9]{1,18}')
            AND try_cast(piece AS BIGINT) > 0) AS n_carried,
        count(DISTINCT marker) FILTER (gt = '1/1') AS n_hom_alt
    FROM cells GROUP BY ALL
)
SELECT *, n_carried / n_markers AS carried_share,
    rank() OVER (PARTITION BY class_set ORDER BY n_carried DESC) AS load_rank
FROM loads
