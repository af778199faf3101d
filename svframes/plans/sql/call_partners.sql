-- uses: distinct_calls
SELECT a.call_id, a.sample_name, a.call_set, a.svtype, count(b.call_id) > 0 AS confirmed,
    count(*) FILTER (a.svtype = b.svtype) > 0 AS same_type
FROM distinct_calls a
LEFT JOIN distinct_calls b
    ON b.sample_name = a.sample_name AND b.chrom = a.chrom AND b.call_set = if(a.call_set = 'manta', 'smoove', 'manta')
    AND b.pos BETWEEN a.pos - 1000 AND a.pos + 1000 AND b.call_end BETWEEN a.call_end - 1000 AND a.call_end + 1000
WHERE a.call_set IN ('manta', 'smoove')
GROUP BY ALL
