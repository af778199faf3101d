-- uses: export_caller_bed
WITH sites AS (
    SELECT lead_call_id, effect, impact, gene_id, bool_or(high_quality) AS high_quality
    FROM export_caller_bed GROUP BY ALL
)
SELECT sample_name, effect, impact, count(*) AS n_sites, count(*) FILTER (high_quality) AS n_high_quality,
    len([gene FOR gene IN list_distinct(flatten(list(string_split(gene_id, '&')))) IF gene <> '']) AS n_genes,
    count(*) / sum(count(*)) OVER (PARTITION BY sample_name) AS site_share
FROM sites JOIN merge_callers_per_sample USING (lead_call_id)
GROUP BY sample_name, effect, impact
