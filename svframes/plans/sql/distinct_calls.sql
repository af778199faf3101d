SELECT *,
    coalesce(end_pos, pos) AS call_end,
    least(pos, call_end) AS span_start,
    greatest(pos, call_end) AS span_end,
    list_max([abs(entry) FOR entry IN svlen]) AS size,
    coalesce(size > 100000, false) AS oversize,
    [if(regexp_full_match(piece, '[0-9]{1,18}'), try_cast(piece AS BIGINT), NULL)
        FOR piece IN regexp_split_to_array(gt, '[/|]')] AS indexes,
    coalesce(list_max(indexes) > 0, false) AS carrier,
    if(len(indexes) = 2, (indexes[1] > 0)::INT + (indexes[2] > 0)::INT, NULL) AS dosage
FROM (SELECT DISTINCT * FROM sv_calls)
