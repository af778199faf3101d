-- uses: renamed_matches
WITH pairs AS (
    SELECT DISTINCT least(strain1, strain2) AS strain_i, greatest(strain1, strain2) AS strain_j, chrom, start_pos,
        stop_pos
    FROM renamed_matches WHERE strain1 <> strain2 AND stop_pos > start_pos
), changes AS (
    SELECT strain_i, strain_j, chrom, point, sum(step) AS step
    FROM (SELECT *, unnest([start_pos, stop_pos]) AS point, unnest([1, -1]) AS step FROM pairs)
    GROUP BY ALL
), edges AS (
    SELECT *, sum(step) OVER (PARTITION BY strain_i, strain_j, chrom ORDER BY point) AS depth
    FROM changes QUALIFY depth = 0 OR depth = step
), blocks AS (
    SELECT *, point - lag(point) OVER (PARTITION BY strain_i, strain_j, chrom ORDER BY point) AS size
    FROM edges QUALIFY depth = 0
)
SELECT strain_i, strain_j, count(*) AS n_blocks, count(DISTINCT chrom) AS n_chroms, sum(size)::BIGINT AS shared_length,
    max(size) AS longest_block
FROM blocks
GROUP BY ALL
