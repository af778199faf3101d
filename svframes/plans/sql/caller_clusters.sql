-- uses: filter_sample_calls
WITH RECURSIVE calls AS (
    SELECT c.*, caller FROM distinct_calls c JOIN filter_sample_calls USING (call_id)
    WHERE coalesce(size, 30) >= 30
        AND c.sample_name IN (SELECT sample_name FROM sv_calls WHERE call_set = 'manta')
        AND c.sample_name IN (SELECT sample_name FROM sv_calls WHERE call_set = 'recall')
), links AS (
    SELECT a.call_id AS one, b.call_id AS other
    FROM calls a JOIN calls b
        ON a.sample_name = b.sample_name AND a.chrom = b.chrom AND b.pos BETWEEN a.pos - 1000 AND a.pos + 1000
    WHERE greatest(abs(a.pos - b.pos), abs(a.call_end - b.call_end)) <= least(1000, greatest(a.size, b.size))
), reached(call_id, root) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, root FROM reached JOIN links ON one = call_id
)
SELECT calls.*, first(call_id) OVER (PARTITION BY root ORDER BY caller, pos, call_id) AS lead_call_id
FROM calls JOIN (SELECT call_id, min(root) AS root FROM reached GROUP BY ALL) USING (call_id)
