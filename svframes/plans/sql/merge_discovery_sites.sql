-- uses: distinct_calls
WITH RECURSIVE calls AS (
    FROM distinct_calls WHERE call_set = 'smoove' AND coalesce(size, 30) >= 30
), links AS (
    SELECT a.call_id AS one, b.call_id AS other
    FROM calls a JOIN calls b
        ON a.chrom = b.chrom AND a.svtype IS NOT DISTINCT FROM b.svtype AND b.pos BETWEEN a.pos - 1000 AND a.pos + 1000
    WHERE greatest(abs(a.pos - b.pos), abs(a.call_end - b.call_end)) <= least(1000, greatest(a.size, b.size))
), reached(call_id, root) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, root FROM reached JOIN links ON one = call_id
), clusters AS (
    SELECT first(call_id ORDER BY pos, call_id) AS call_id, count(*) AS n_calls,
        count(DISTINCT sample_name) AS n_samples
    FROM calls JOIN (SELECT call_id, min(root) AS root FROM reached GROUP BY ALL) USING (call_id)
    GROUP BY root
)
SELECT call_id AS lead_call_id, row_number() OVER (ORDER BY chrom, pos, call_id) AS site_no, chrom, pos,
    call_end AS end_pos, svtype, n_calls, n_samples
FROM clusters JOIN calls USING (call_id)
