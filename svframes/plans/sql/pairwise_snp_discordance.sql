-- uses: vcf_alternates, vcf_indexes
WITH usable AS (
    SELECT file_name, line_no, sample_name, pair::TEXT AS pair
    FROM vcf_indexes SEMI JOIN (FROM vcf_alternates WHERE kind = 'snp') USING (file_name, line_no)
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_name, line_no, sample_name) AND pair IS NOT NULL
)
SELECT a.sample_name AS sample_i, b.sample_name AS sample_j, count(*) AS n_compared,
    count(*) FILTER (a.pair <> b.pair) AS discordance, count(*) FILTER (a.pair = b.pair) / count(*) AS concordance
FROM usable a JOIN usable b USING (file_name, line_no)
WHERE a.sample_name < b.sample_name
GROUP BY ALL
