WITH firsts AS (
    SELECT *, regexp_replace(caller_label, '_[^_]*$', '') AS sample_name,
        regexp_extract(caller_label, '_([^_]*)$', 1) AS caller
    FROM sv_beds WHERE gt = '1/1'
    QUALIFY bed_id = min(bed_id) OVER (PARTITION BY sample_name, chrom, start_pos, end_pos)
), typed AS (
    SELECT *, if(contains(svtype_caller, ',') OR (caller = 'manta' AND svtype <> 'BND'), svtype_caller, svtype) AS kind,
        if(contains(kind, ','), 'COMPLEX', kind) AS svtype_clean
    FROM firsts
)
SELECT DISTINCT bed_id, unnest(coalesce(string_split(if(gene_id = '', 'Intergenic', gene_id), '&'), [NULL])) AS gene_id,
    sample_name, caller, chrom, start_pos, end_pos, kind AS svtype, svtype_clean,
    string_split(if(transcript = '', 'Intergenic', transcript), '&')[1] AS transcript, end_pos - start_pos AS sv_size,
    CASE WHEN impact = 'HIGH' THEN 'HIGH' WHEN impact <> 'HIGH' THEN 'LOW-MOD' END AS high_eff
FROM typed
WHERE kind <> 'BND' AND NOT contains(kind, 'TRA')
    AND NOT (chrom = 'MtDNA' AND svtype_clean IN ('DUP', 'INV', 'COMPLEX'))
