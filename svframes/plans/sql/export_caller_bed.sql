-- uses: merge_callers_per_sample, span_effects
WITH seen AS (
    SELECT lead_call_id, caller, first(gt ORDER BY pos, call_id) AS gt, first(strands ORDER BY pos, call_id) AS strands,
        string_agg(svtype, ',' ORDER BY pos, call_id) AS types,
        string_agg(concat(chrom, '_', pos, '-', chrom, '_', call_end), ',' ORDER BY pos, call_id) AS places
    FROM caller_clusters GROUP BY ALL
)
SELECT lead_call_id, sample_name || '_' || caller AS caller_label, m.chrom, pos AS start_pos, end_pos, supp, svtype,
    coalesce(strands, '--') AS strand, coalesce(types, 'NaN') AS svtype_caller, coalesce(places, 'NaN') AS svpos_caller,
    coalesce(gt, './.') AS gt, coalesce(effect, '') AS effect, coalesce(impact, '') AS impact,
    coalesce(gene_list, '') AS gene_id, coalesce(gt = '1/1', false) AS high_quality
FROM (SELECT *, unnest(['manta', 'smoove']) AS caller FROM merge_callers_per_sample) m
LEFT JOIN seen USING (lead_call_id, caller)
JOIN span_effects e ON e.chrom = m.chrom AND span_start = least(pos, end_pos) AND span_end = greatest(pos, end_pos)
WHERE svtype IS DISTINCT FROM 'INV' OR pos <= end_pos
