-- uses: span_effects
SELECT * FROM span_effects SEMI JOIN (FROM distinct_calls WHERE NOT oversize) USING (chrom, span_start, span_end)
