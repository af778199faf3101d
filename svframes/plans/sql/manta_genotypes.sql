-- uses: manta_sites
SELECT chrom AS file_name, pos AS line_no, unnest(cells) AS gt, NULL::BIGINT AS read_depth,
    unnest((SELECT list(DISTINCT sample_name ORDER BY sample_name) FROM sv_calls
        WHERE call_set = 'manta')) AS sample_name
FROM manta_sites
