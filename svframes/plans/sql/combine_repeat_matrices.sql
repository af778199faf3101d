-- uses: matrix_cells
WITH split AS (
    SELECT *, string_split(marker, '_') AS parts, unnest(string_split(alt_allele, ',')) AS alt,
        generate_subscripts(string_split(alt_allele, ','), 1) AS place
    FROM matrix_cells
), cells AS (
    SELECT *, (dense_rank() OVER (PARTITION BY marker ORDER BY file_name, line_no, place))::INT AS alt_no,
        CASE WHEN gt = '0/0' THEN -1 WHEN gt = '0/1' THEN 0 WHEN contains(gt, alt_no::TEXT) THEN 1 END AS code
    FROM split
), alleles AS (
    SELECT marker, alt_no, chrom, pos, ref_allele, alt AS alt_allele, parts[4] AS repeat_name,
        parts[5] || coalesce('_' || parts[6], '') AS repeat_class,
        string_agg(coalesce(code, -1), ',' ORDER BY sample_name) AS codes
    FROM cells GROUP BY ALL HAVING count(code) > 0
)
SELECT * EXCLUDE (codes),
    CASE WHEN repeat_class IN ('Low_complexity', 'Unknown') THEN 'Unknown'
        WHEN repeat_class IN ('Satellite', 'Simple_repeat') THEN 'SimpleRepeats'
        WHEN bool_or(repeat_name <> ')n') OVER (PARTITION BY repeat_class) THEN 'Transposon'
        ELSE 'SimpleRepeats' END AS class_set,
    codes
FROM alleles
