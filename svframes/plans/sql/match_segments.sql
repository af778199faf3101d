SELECT chrom, row_number() OVER along AS segment_no, point AS start_pos, lead(point) OVER along AS stop_pos
FROM (SELECT DISTINCT chrom, unnest([start_pos, stop_pos]) AS point FROM ibd_matches)
WINDOW along AS (PARTITION BY chrom ORDER BY point)
QUALIFY stop_pos IS NOT NULL
