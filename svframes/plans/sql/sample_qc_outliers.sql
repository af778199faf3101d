-- uses: distinct_calls
WITH libraries AS (
    SELECT call_set, sample_name, count(*) AS n_calls,
        count(*) FILTER (filter_status = 'PASS') / count(*) AS pass_share,
        median(count(*)::DOUBLE) OVER (PARTITION BY call_set) AS median_calls
    FROM distinct_calls WHERE call_set IN ('manta', 'smoove') GROUP BY call_set, sample_name
)
SELECT *, median(abs(n_calls - median_calls)) OVER (PARTITION BY call_set) AS mad_calls,
    abs(n_calls - median_calls) > 5 * mad_calls AS is_outlier
FROM libraries
