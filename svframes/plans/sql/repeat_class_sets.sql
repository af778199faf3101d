-- uses: matched_hits
SELECT hit_source, repeat_class,
    CASE WHEN repeat_class IN ('Low_complexity', 'Unknown') THEN 'Unknown'
        WHEN repeat_class IN ('Satellite', 'Simple_repeat') THEN 'SimpleRepeats'
        WHEN bool_or(repeat_name <> ')n') THEN 'Transposon' ELSE 'SimpleRepeats' END AS class_set,
    count(*) AS n_rows, count(DISTINCT repeat_name) AS n_names
FROM matched_hits
GROUP BY hit_source, repeat_class
