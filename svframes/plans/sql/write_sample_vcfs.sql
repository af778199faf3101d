-- uses: distinct_calls
SELECT call_id, sample_name || '_' || call_set AS file_label,
    row_number() OVER (PARTITION BY file_label ORDER BY chrom, pos, call_id) AS record_no,
    concat_ws(chr(9), chrom, pos, coalesce(variant_id, '.'), ref_allele, alt_allele,
        if(isfinite(qual), try_cast(qual::TEXT AS DECIMAL(38, 2))::TEXT, '.'), coalesce(filter_status, '.'),
        coalesce(nullif(concat_ws(';', 'END=' || end_pos, 'SVTYPE=' || svtype,
            'SVLEN=' || list_aggregate(svlen, 'string_agg', ',')), ''), '.'),
        'GT:FT', coalesce(gt, '.') || ':' || coalesce(ft, '.')) AS line_text
FROM distinct_calls
