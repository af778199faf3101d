-- uses: filter_sample_calls
SELECT kept.* EXCLUDE (svtype, ft), called_at FROM filter_sample_calls kept JOIN distinct_calls USING (call_id)
