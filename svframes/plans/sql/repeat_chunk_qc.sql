-- uses: matched_hits
WITH matched AS (
    SELECT chunk_file, count(*) AS n_matched, count(DISTINCT bit_score) AS n_scores,
        count(DISTINCT [repeat_class]) AS n_classes, count(DISTINCT [repeat_name]) AS n_names
    FROM matched_hits GROUP BY ALL
), chunks AS (
    SELECT chunk_file, count(*) AS n_hits,
        count(*) FILTER (query_key NOT IN (SELECT query_key FROM matched_hits)) AS n_orphans
    FROM repeat_hits GROUP BY chunk_file
)
SELECT chunk_file, n_hits, coalesce(n_matched, 0) AS n_matched, coalesce(n_scores, 0) AS n_scores,
    coalesce(n_classes, 0) AS n_classes, coalesce(n_names, 0) AS n_names, n_orphans
FROM chunks LEFT JOIN matched USING (chunk_file)
