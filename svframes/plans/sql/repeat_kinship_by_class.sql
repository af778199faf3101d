-- uses: combine_repeat_matrices
WITH cohort AS (
    SELECT list(DISTINCT sample_name ORDER BY sample_name) AS samples FROM read_genotype_matrices
), cells AS (
    SELECT matrix AS class_set, marker, alt_no, unnest(samples) AS name,
        unnest(string_split(codes, ','))::INT + 1 AS dosage
    FROM (SELECT *, unnest([class_set, 'All_Repeats']) AS matrix FROM combine_repeat_matrices), cohort
), centred AS (
    SELECT *, avg(dosage) OVER (PARTITION BY class_set, marker, alt_no) / 2 AS p FROM cells QUALIFY p > 0 AND p < 1
)
SELECT class_set, a.name AS sample_i, b.name AS sample_j,
    sum((a.dosage - 2 * a.p) * (b.dosage - 2 * a.p)) / sum(2 * a.p * (1 - a.p)) AS kinship
FROM centred a JOIN centred b USING (class_set, marker, alt_no)
GROUP BY ALL
