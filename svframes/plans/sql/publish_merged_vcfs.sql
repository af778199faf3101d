-- uses: export_caller_bed
WITH columns_of_site AS (
    SELECT lead_call_id, effect, impact, gene_id,
        list(concat_ws(':', gt, strand, svtype_caller, svpos_caller) ORDER BY caller_label) AS fields
    FROM export_caller_bed GROUP BY ALL
)
SELECT lead_call_id, sample_name,
    row_number() OVER (PARTITION BY sample_name ORDER BY chrom, pos, lead_call_id) AS record_no,
    chrom, pos, end_pos, ref_allele, alt_allele, svtype, supp, supp_vec,
    if(effect = '', NULL, concat_ws('|', split_part(alt_allele, ',', 1), effect, impact, gene_id, gene_id)) AS ann,
    fields[1] AS manta_field, fields[2] AS smoove_field
FROM merge_callers_per_sample
JOIN columns_of_site USING (lead_call_id)
JOIN (SELECT call_id AS lead_call_id, ref_allele, alt_allele FROM distinct_calls) USING (lead_call_id)
