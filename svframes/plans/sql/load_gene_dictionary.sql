SELECT gene_id, coalesce(nullif(symbol, ''), sequence_name, '') AS gene_name
FROM gene_ids
WHERE gene_status = 'Live'
QUALIFY line_no = max(line_no) OVER (PARTITION BY gene_id)
