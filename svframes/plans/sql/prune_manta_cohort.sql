-- uses: manta_sites, span_effects
SELECT c.chrom, c.pos, end_pos, svtype, list_aggregate(svlen, 'string_agg', ',') AS svlen, contig,
    array_to_string([if(contains(cell, '.'), '0/0', cell) FOR cell IN cells], ',') AS genotypes, effect, impact,
        gene_list
FROM distinct_calls c
JOIN span_effects USING (chrom, span_start, span_end)
JOIN manta_sites ON first_call_id = call_id
WHERE NOT oversize
