-- uses: distinct_calls
SELECT chrom, window_start, count(*) AS n_calls, count(DISTINCT (pos, end_pos, svtype)) AS n_sites,
    count(DISTINCT sample_name) AS n_samples
FROM (SELECT *, (pos // 50000 - unnest([0, 1])) * 50000 AS window_start FROM distinct_calls)
WHERE filter_status = 'PASS' AND NOT oversize AND carrier AND window_start BETWEEN 0 AND pos
GROUP BY ALL
