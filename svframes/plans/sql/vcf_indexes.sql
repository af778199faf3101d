-- uses: read_vcf_genotypes
SELECT *,
    [if(regexp_full_match(piece, '[0-9]{1,18}'), try_cast(piece AS BIGINT), NULL)
        FOR piece IN regexp_split_to_array(gt, '[/|]')] AS indexes,
    if(len(indexes) = 2 AND list_count(indexes) = 2, list_sort(indexes), NULL) AS pair
FROM read_vcf_genotypes
