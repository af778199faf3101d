-- uses: annotation_fields
SELECT * EXCLUDE (f), f[1] AS ann_allele, coalesce(f[2], '') AS effect, coalesce(f[3], '') AS impact,
    coalesce(f[4], '') AS gene_name, coalesce(f[5], '') AS gene_id
FROM annotation_fields
