-- uses: repeat_class_sets
WITH best AS (
    SELECT m.*, class_set,
        concat_ws('_', chrom, pos, alt_allele, coalesce(repeat_name, 'NA'), coalesce(m.repeat_class, 'NA')) AS marker
    FROM matched_hits m
    JOIN repeat_class_sets s ON s.hit_source = m.hit_source AND s.repeat_class IS NOT DISTINCT FROM m.repeat_class
    QUALIFY bit_score = max(bit_score) OVER (
        PARTITION BY m.hit_source, if(m.hit_source = 'contig', [chrom, pos::TEXT, alt_allele], [query_key]))
), entries AS (
    SELECT hit_source, class_set, chrom, pos, marker, ref_allele, alt_allele, group_gt,
        unnest(string_split(samples, ',')) AS listed,
        string_split(unnest(string_split(coalesce(gt_ft, samples), ',')), ':') AS parts
    FROM best
    WHERE hit_source = 'contig' OR len(string_split(gt_ft, ',')) = len(string_split(samples, ','))
)
SELECT * EXCLUDE (group_gt, listed, parts), if(hit_source = 'contig', parts[1], listed) AS sample_name,
    coalesce(group_gt, if(parts[1] = './.', '0/0', parts[1])) AS gt
FROM entries
WHERE parts[2] IN ('PASS', '.')
