WITH lines AS (
    SELECT *, string_split(line_text, chr(9)) AS f FROM text_lines WHERE file_kind = 'vcf'
), headers AS (
    SELECT file_name, min(line_no) AS header_no, first(f ORDER BY line_no) AS titles
    FROM lines WHERE starts_with(line_text, '#CHROM') GROUP BY file_name
)
SELECT file_name, line_no, f, titles
FROM lines JOIN headers USING (file_name)
WHERE line_no > header_no AND NOT starts_with(line_text, '#') AND len(f) = len(titles) AND len(f) >= 8
    AND regexp_full_match(f[2], '[0-9]{1,18}')
