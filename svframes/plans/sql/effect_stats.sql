-- uses: list_annotations
WITH terms AS (
    SELECT DISTINCT file_name, line_no, entry_no, unnest(string_split(effect, '&')) AS effect, impact, gene_id
    FROM list_annotations
)
SELECT effect, impact, count(*) AS n_annotations, count(DISTINCT (file_name, line_no)) AS n_records,
    len(list_distinct(list_append(flatten(list(string_split(gene_id, '&'))), ''))) - 1 AS n_genes,
    count(*) / sum(count(*)) OVER () AS annotation_share
FROM terms
GROUP BY effect, impact
