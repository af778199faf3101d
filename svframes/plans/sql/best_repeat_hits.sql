WITH candidates AS (
    SELECT query_key, repeat_name, repeat_class, max(bit_score) AS bit_score FROM repeat_hits GROUP BY ALL
), sequences AS (
    SELECT query_key, list(bit_score ORDER BY bit_score DESC) AS scores FROM candidates GROUP BY ALL
)
SELECT candidates.*, count(*) OVER (PARTITION BY query_key) AS n_tied, len(scores) AS n_candidates,
    bit_score - scores[2] AS margin
FROM candidates JOIN sequences USING (query_key)
WHERE bit_score = scores[1]
