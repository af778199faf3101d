WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS n, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), numbered AS MATERIALIZED (SELECT * FROM texts),
ahead AS MATERIALIZED (
    SELECT is_item, id, n, first, list(word) OVER (PARTITION BY n ORDER BY first ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS words
    FROM (SELECT is_item, id, n, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM numbered)
), windows AS (
    SELECT id AS item_id, len(words) AS size, words AS phrase FROM ahead WHERE is_item AND (first = 1 OR len(words) = 13)
), stretches AS (
    SELECT n, first, words[:size] AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words) WHERE NOT is_item
), hits AS (
    SELECT n, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT n, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS place
          FROM stretches JOIN windows USING (phrase))
    GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM numbered LEFT JOIN hits USING (n) WHERE NOT is_item
