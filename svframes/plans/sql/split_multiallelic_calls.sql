-- uses: distinct_calls
SELECT call_id, n::INT AS alt_no, alt AS alt_allele, svlen[n] AS svlen,
    CASE WHEN gt = '0/0' THEN -1 WHEN gt = '0/1' THEN 0 WHEN contains(gt, n::TEXT) THEN 1 END AS loose_code,
    CASE WHEN gt = '0/0' THEN -1 WHEN ends_with(gt, '/' || n) THEN if(contains(gt, '0/'), 0, 1) END AS strict_code
FROM distinct_calls, unnest(string_split(alt_allele, ',')) WITH ORDINALITY AS alts(alt, n)
