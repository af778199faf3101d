-- uses: filter_repeat_matrices
WITH cohort AS (
    SELECT list(DISTINCT sample_name ORDER BY sample_name) AS samples FROM read_genotype_matrices
), cells AS (
    SELECT marker, alt_no, unnest(samples) AS name, unnest(string_split(codes, ','))::INT + 1 AS dosage
    FROM filter_repeat_matrices, cohort
), centred AS (
    SELECT *, avg(dosage) OVER (PARTITION BY marker, alt_no) / 2 AS p FROM cells QUALIFY p > 0 AND p < 1
)
SELECT a.name AS sample_i, b.name AS sample_j,
    sum((a.dosage - 2 * a.p) * (b.dosage - 2 * a.p)) / sum(2 * a.p * (1 - a.p)) AS kinship, count(*) AS n_markers
FROM centred a JOIN centred b USING (marker, alt_no)
GROUP BY ALL
