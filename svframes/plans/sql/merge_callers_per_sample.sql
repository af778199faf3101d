-- uses: caller_clusters
SELECT lead_call_id, sample_name, chrom, pos, call_end AS end_pos, svtype,
    (count(DISTINCT caller) OVER site)::INT AS supp,
    concat((bool_or(caller = 'manta') OVER site)::INT, (bool_or(caller = 'smoove') OVER site)::INT) AS supp_vec,
    count(*) OVER site AS n_calls
FROM caller_clusters
WINDOW site AS (PARTITION BY lead_call_id)
QUALIFY call_id = lead_call_id
