-- uses: matrix_cells
WITH split AS (
    SELECT *, string_split(marker, '_') AS parts, unnest(string_split(alt_allele, ',')) AS alt,
        generate_subscripts(string_split(alt_allele, ','), 1) AS place
    FROM matrix_cells WHERE ref_allele <> 'N' AND alt_allele <> 'N'
), kept AS (
    SELECT marker FROM split GROUP BY marker
    HAVING bool_or(gt = '1/1') AND 20 * count(*) FILTER (gt = '0/0') BETWEEN count(*) AND 19 * count(*)
), cells AS (
    SELECT *, (dense_rank() OVER (PARTITION BY marker ORDER BY file_name, line_no, place))::INT AS alt_no,
        CASE WHEN gt = '0/0' THEN -1 WHEN ends_with(gt, '/' || alt_no) THEN if(contains(gt, '0/'), 0, 1) END AS code
    FROM split JOIN kept USING (marker)
)
SELECT marker, alt_no, chrom, pos, ref_allele, alt AS alt_allele, parts[4] AS repeat_name,
    parts[5] || coalesce('_' || parts[6], '') AS repeat_class,
    string_agg(coalesce(code, -1), ',' ORDER BY sample_name) AS codes
FROM cells GROUP BY ALL HAVING count(code) > 0
