-- uses: clean_sample_beds
WITH variants AS (
    SELECT chrom, start_pos, end_pos, svtype_clean, list(DISTINCT sample_name) AS carriers
    FROM clean_sample_beds GROUP BY ALL
), cohort AS (
    SELECT list(DISTINCT sample_name ORDER BY sample_name) AS samples FROM clean_sample_beds
)
SELECT chrom, start_pos, end_pos, svtype_clean, len(samples) AS n_samples,
    sum(len(carriers)) OVER (PARTITION BY chrom, start_pos, end_pos) / len(samples) AS af,
    array_to_string([if(list_contains(carriers, name), 1, -1) FOR name IN samples], ',') AS genotypes
FROM variants, cohort
