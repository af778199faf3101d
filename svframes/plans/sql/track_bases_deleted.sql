-- uses: distinct_calls
WITH deletions AS (
    SELECT DISTINCT sample_name, chrom, pos - 1 AS start_pos, end_pos FROM distinct_calls
    WHERE svtype = 'DEL' AND filter_status = 'PASS' AND end_pos >= pos AND NOT oversize AND carrier
), cuts AS (
    SELECT chrom, unnest([start_pos, end_pos]) AS point FROM deletions
    UNION SELECT chrom, unnest([start_pos, end_pos]) FROM feature_tracks
), stretches AS (
    SELECT *, lead(point) OVER (PARTITION BY chrom ORDER BY point) - point AS bases FROM cuts
), covered AS (
    SELECT DISTINCT s.*, track
    FROM stretches s JOIN feature_tracks f ON f.chrom = s.chrom AND start_pos <= point AND point < end_pos
), lost AS (
    SELECT DISTINCT s.chrom, point, sample_name
    FROM stretches s JOIN deletions d ON d.chrom = s.chrom AND start_pos <= point AND point < end_pos
)
SELECT sample_name, track, sum(bases)::BIGINT AS deleted_bases, track_bases,
    deleted_bases / track_bases AS deleted_share
FROM (SELECT *, (sum(bases) OVER (PARTITION BY track))::BIGINT AS track_bases FROM covered)
JOIN lost USING (chrom, point)
GROUP BY sample_name, track, track_bases
