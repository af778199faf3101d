-- uses: match_segments
SELECT s.chrom, chrom_no::INT AS chrom_no, segment_no, s.start_pos, s.stop_pos, count(m.chrom) AS n_matches
FROM match_segments s
JOIN (SELECT chrom, row_number() OVER (ORDER BY chrom) AS chrom_no FROM ibd_matches GROUP BY chrom) USING (chrom)
LEFT JOIN ibd_matches m ON m.chrom = s.chrom AND m.start_pos <= s.start_pos AND m.stop_pos >= s.stop_pos
WHERE s.stop_pos - s.start_pos > 1000
GROUP BY ALL
