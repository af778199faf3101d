-- uses: filter_sample_calls
WITH calls AS (
    SELECT *, coalesce(span_start > max(span_end) OVER (
        PARTITION BY chrom ORDER BY span_start, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM distinct_calls SEMI JOIN filter_sample_calls USING (call_id)
    WHERE svtype IN ('DEL', 'DUP') AND carrier
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY chrom ORDER BY span_start, call_id) AS region FROM calls
), depths AS (
    SELECT chrom, region, base, count(DISTINCT sample_name) AS depth
    FROM numbered JOIN (SELECT DISTINCT chrom, region, span_start AS base FROM numbered) USING (chrom, region)
    WHERE base BETWEEN span_start AND span_end GROUP BY ALL
)
SELECT chrom, min(span_start) AS region_start, max(span_end) AS region_end, count(*) AS n_calls,
    count(DISTINCT sample_name) AS n_samples,
    count(DISTINCT sample_name) FILTER (svtype = 'DEL') AS n_loss,
    count(DISTINCT sample_name) FILTER (svtype = 'DUP') AS n_gain,
    max(peak) AS peak_samples,
    count(DISTINCT sample_name) / (SELECT count(DISTINCT sample_name) FROM filter_sample_calls) AS frequency
FROM numbered JOIN (SELECT chrom, region, max(depth) AS peak FROM depths GROUP BY ALL) USING (chrom, region)
GROUP BY chrom, region
