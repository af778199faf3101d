-- uses: haplotype_runs
SELECT least(length((size * size * size * size * size)::TEXT) - 1, 29)::INT AS bin_no, count(*) AS n_runs,
    min(hap_length) AS min_length, max(hap_length) AS max_length
FROM (SELECT hap_length, hap_length::HUGEINT AS size FROM haplotype_runs WHERE hap_length BETWEEN 1 AND 1000000)
GROUP BY ALL
