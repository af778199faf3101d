-- uses: distinct_calls
SELECT call_id, sample_name, chrom, pos,
    CASE WHEN sample_name NOT IN (SELECT sample_name FROM sample_manifest) THEN 'unknown_sample'
        WHEN end_pos < pos THEN 'end_before_pos'
        WHEN list_max(indexes) > len(string_split(alt_allele, ',')) THEN 'bad_allele_index'
        ELSE 'ok' END AS verdict
FROM distinct_calls
