-- uses: repeat_entries
SELECT * EXCLUDE (hit_source, gt), max(gt) AS gt FROM repeat_entries WHERE hit_source = 'contig' GROUP BY ALL
