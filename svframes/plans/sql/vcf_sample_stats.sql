-- uses: vcf_indexes
SELECT sample_name, count(*) FILTER (pair[2] = 0) AS n_hom_ref, count(*) FILTER (pair[1] <> pair[2]) AS n_het,
    count(*) FILTER (pair[1] = pair[2] AND pair[1] > 0) AS n_hom_alt,
    count(*) FILTER (len(indexes) = 1 AND indexes[1] IS NOT NULL) AS n_haploid,
    count(*) - count(pair) - n_haploid AS n_missing,
    count(*) FILTER (n_carriers = 1 AND list_max(indexes) > 0) AS n_singletons, avg(read_depth) AS mean_depth
FROM (
    SELECT *, count(*) FILTER (list_max(indexes) > 0) OVER (PARTITION BY file_name, line_no) AS n_carriers
        FROM vcf_indexes
)
GROUP BY sample_name
