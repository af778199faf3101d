WITH lines AS (
    SELECT *, if(file_kind = 'vcf', string_split(line_text, chr(9)), regexp_extract_all(line_text, '[^ \t]+')) AS f,
        [regexp_full_match(field, '[0-9]{1,18}') FOR field IN f] AS whole,
        [regexp_full_match(field, '[0-9]+(\.[0-9]+)?') FOR field IN f] AS plain
    FROM text_lines
), headers AS (
    SELECT file_kind, file_name, min(line_no) AS header_no, first(len(f) ORDER BY line_no) AS width
    FROM lines WHERE if(file_kind = 'vcf', starts_with(line_text, '#CHROM'), line_no = 1) GROUP BY ALL
)
SELECT file_name, line_no,
    CASE WHEN file_kind = 'vcf' AND line_text <> '' AND NOT starts_with(line_text, '#') THEN
            CASE WHEN width IS NULL THEN 'no_header' WHEN line_no < header_no THEN 'before_header'
                WHEN len(f) <> width OR width < 8 THEN 'field_count' WHEN NOT whole[2] THEN 'bad_position' END
        WHEN file_kind = 'gmatrix' AND line_no > 1 AND len(f) > 0 THEN
            CASE WHEN width IS NULL THEN 'no_header' WHEN len(f) <> width THEN 'field_count'
                WHEN whole[2] IS NOT TRUE THEN 'bad_position' END
        WHEN file_kind = 'repeat_out' AND line_no > 3 AND len(f) > 0 THEN
            CASE WHEN len(f) NOT IN (15, 16) THEN 'field_count' WHEN NOT whole[1] THEN 'bad_bit_score'
                WHEN NOT whole[6] THEN 'bad_query_match_start' WHEN NOT whole[7] THEN 'bad_query_match_end'
                WHEN NOT plain[2] THEN 'bad_perc_div' WHEN NOT plain[3] THEN 'bad_perc_del'
                WHEN NOT plain[4] THEN 'bad_perc_ins' END
    END AS reason,
    line_text, file_kind
FROM lines LEFT JOIN headers USING (file_kind, file_name)
WHERE reason IS NOT NULL
