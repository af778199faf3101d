-- uses: matrix_cells
WITH markers AS (
    SELECT marker, count(*) AS total, count(*) FILTER (gt = '1/1') > 0 AS has_hom_alt,
        20 * count(*) FILTER (gt = '0/0') BETWEEN count(*) AND 19 * count(*) AS is_common
    FROM matrix_cells GROUP BY marker
)
SELECT marker, coalesce(gt, 'NA') AS gt, count(*) AS n_cells, count(*) / max(total) AS gt_share, has_hom_alt, is_common
FROM matrix_cells JOIN markers USING (marker)
GROUP BY ALL
