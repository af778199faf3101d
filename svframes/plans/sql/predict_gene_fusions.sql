-- uses: distinct_calls, build_transcript_regions
WITH variants AS (
    SELECT min(call_id) AS first_call_id, chrom, span_start, span_end, svtype, alt_allele
    FROM distinct_calls GROUP BY chrom, pos, span_start, span_end, svtype, alt_allele
), junctions AS (
    SELECT first_call_id, svtype, [chrom, chrom] AS chroms, [span_start, span_end] AS places, keeps_low
    FROM variants JOIN (VALUES ('DEL', [true, false]), ('DUP', [false, true]), ('INV', [true, true]),
        ('INV', [false, false])) AS kinds(svtype, keeps_low) USING (svtype)
    UNION ALL
    SELECT first_call_id, svtype, [chrom, regexp_extract(alt_allele, '[\[\]]([^\[\]]*):', 1)],
        [span_start, try_cast(regexp_extract(alt_allele, ':([0-9]+)[\[\]]', 1) AS BIGINT)],
        [regexp_matches(alt_allele, '^[A-Za-z]'), contains(alt_allele, ']')]
    FROM variants
    WHERE svtype = 'BND' AND contains(alt_allele, '[') <> contains(alt_allele, ']')
        AND regexp_matches(alt_allele, '^[A-Za-z]') <> regexp_matches(alt_allele, '[A-Za-z]$')
        AND regexp_full_match(alt_allele, '[A-Za-z]*[\[\]][^\[\]]*:[0-9]{1,18}[\[\]][A-Za-z]*')
), regions AS (
    SELECT *, min(first_pos) OVER transcript AS lowest, max(last_pos) OVER transcript AS highest,
        sum(if(region = 'coding', last_pos - first_pos + 1, 0)) OVER transcript AS n_coding
    FROM build_transcript_regions WINDOW transcript AS (PARTITION BY transcript_id)
), cuts AS (
    SELECT first_call_id, svtype, keeps_low, side, transcript_id, gene_id, (strand = '+') = keeps_low[side] AS is_head,
        if(region = 'intron' AND coding_before BETWEEN 1 AND n_coding - 1, coding_before % 3, NULL) AS phase
    FROM (SELECT *, unnest([1, 2]) AS side FROM junctions)
    JOIN regions ON chrom = chroms[side] AND places[side] BETWEEN first_pos AND last_pos
    WHERE NOT (chrom = chroms[3 - side] AND places[3 - side] BETWEEN lowest AND highest)
)
SELECT first_call_id, h.transcript_id AS head_transcript, t.transcript_id AS tail_transcript,
    h.gene_id AS head_gene, t.gene_id AS tail_gene, svtype, h.phase = t.phase AS in_frame
FROM cuts h JOIN cuts t USING (first_call_id, svtype, keeps_low)
WHERE h.is_head AND NOT t.is_head AND h.side <> t.side AND h.gene_id <> t.gene_id
