WITH parts AS (
    FROM gene_model WHERE transcript_id IS NOT NULL AND feature IN ('exon', 'CDS', 'stop_codon')
), usable AS (
    SELECT transcript_id, min(gene_id) AS gene_id, min(chrom) AS chrom, min(strand) AS strand,
        min(first_pos) FILTER (feature = 'exon') AS lowest, max(last_pos) FILTER (feature = 'exon') AS highest
    FROM parts GROUP BY transcript_id
    HAVING count(DISTINCT (parts.chrom, parts.gene_id, parts.strand)) = 1 AND min(parts.strand) IN ('+', '-')
        AND bool_and(last_pos >= first_pos) AND bool_or(feature = 'exon')
), covered AS (
    SELECT transcript_id, base, bool_or(feature = 'exon') AS in_exon, in_exon AND bool_or(feature <> 'exon') AS coding
    FROM (SELECT *, unnest(range(first_pos, last_pos + 1)) AS base FROM parts SEMI JOIN usable USING (transcript_id))
    GROUP BY transcript_id, base
), bases AS (
    SELECT *, if(strand = '+', base, -base) AS step,
        count(*) FILTER (coding) OVER (PARTITION BY transcript_id ORDER BY if(strand = '+', base, -base)
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS coding_before,
        count(*) FILTER (coding) OVER (PARTITION BY transcript_id) AS n_coding
    FROM (SELECT *, unnest(range(lowest, highest + 1)) AS base FROM usable) LEFT JOIN covered USING (transcript_id, base)
), labelled AS (
    SELECT *, CASE WHEN coding THEN 'coding' WHEN in_exon IS NOT TRUE THEN 'intron' WHEN n_coding = 0 THEN 'noncoding'
        WHEN coding_before = 0 THEN 'utr5' WHEN coding_before = n_coding THEN 'utr3' ELSE 'noncoding' END AS region
    FROM bases
)
SELECT transcript_id, (row_number() OVER (PARTITION BY transcript_id ORDER BY min(step)))::INT AS region_no,
    gene_id, chrom, strand, region, min(base) AS first_pos, max(base) AS last_pos, min(coding_before) AS coding_before
FROM (SELECT *, step - row_number() OVER (PARTITION BY transcript_id, region ORDER BY step) AS run FROM labelled)
GROUP BY transcript_id, gene_id, chrom, strand, region, run
