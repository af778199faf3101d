WITH sites AS (
    SELECT DISTINCT chrom, pos, end_pos, svtype FROM sv_calls
    WHERE filter_status = 'PASS' AND svtype IN ('DEL', 'DUP', 'INV') AND end_pos >= pos
), known AS (
    SELECT DISTINCT chrom, start_pos AS known_start, end_pos AS known_end, svtype FROM sv_beds
        WHERE end_pos >= start_pos
), matches AS (
    SELECT *, least(end_pos, known_end) - greatest(pos, known_start) + 1 AS shared_bases
    FROM sites JOIN known USING (chrom, svtype)
    WHERE 2 * shared_bases >= end_pos - pos + 1 AND 2 * shared_bases >= known_end - known_start + 1
)
SELECT chrom, pos, end_pos, svtype, count(known_start) OVER site AS n_matches, known_start, known_end, shared_bases
FROM sites LEFT JOIN matches USING (chrom, pos, end_pos, svtype)
WINDOW site AS (PARTITION BY chrom, pos, end_pos, svtype)
QUALIFY row_number() OVER (site ORDER BY shared_bases DESC, known_start, known_end) = 1
