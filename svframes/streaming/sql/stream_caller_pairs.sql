-- uses: distinct_calls
SELECT m.call_id AS manta_call_id, s.call_id AS smoove_call_id, sample_name, chrom, s.pos - m.pos AS pos_gap,
    s.call_end - m.call_end AS end_gap, greatest(m.called_at, s.called_at) AS paired_at
FROM distinct_calls m JOIN distinct_calls s USING (sample_name, chrom, filter_status)
WHERE m.call_set = 'manta' AND s.call_set = 'smoove' AND filter_status = 'PASS'
    AND abs(pos_gap) <= 1000 AND abs(end_gap) <= 1000
