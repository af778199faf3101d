SELECT file_name, line_no, f[1]::BIGINT AS bit_score, f[2]::DOUBLE AS perc_div, f[3]::DOUBLE AS perc_del,
    f[4]::DOUBLE AS perc_ins, f[5] AS query_key, f[6]::BIGINT AS query_match_start, f[7]::BIGINT AS query_match_end,
    f[9] AS repeat_strand, f[10] AS repeat_name, f[11] AS repeat_class, f[16] AS multi_match
FROM (SELECT *, regexp_extract_all(line_text, '[^ \t]+') AS f FROM text_lines WHERE file_kind = 'repeat_out'
    AND line_no > 3)
WHERE len(f) IN (15, 16)
    AND list_bool_and([regexp_full_match(field, '[0-9]{1,18}') FOR field IN [f[1], f[6], f[7]]])
    AND list_bool_and([regexp_full_match(field, '[0-9]+(\.[0-9]+)?') FOR field IN f[2:4]])
