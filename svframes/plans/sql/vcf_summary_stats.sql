-- uses: vcf_alternates
SELECT file_name, len(titles[10:]) AS n_samples, count(*) AS n_records,
    count(*) FILTER ('snp' IN kinds) AS n_snps, count(*) FILTER ('mnp' IN kinds) AS n_mnps,
    count(*) FILTER ('indel' IN kinds) AS n_indels, count(*) FILTER ('other' IN kinds) AS n_others,
    count(*) FILTER (kinds IS NULL) AS n_no_alt, count(*) FILTER (len(kinds) > 1) AS n_multiallelic
FROM vcf_fields
LEFT JOIN (SELECT file_name, line_no, list(kind) AS kinds FROM vcf_alternates GROUP BY ALL) USING (file_name, line_no)
GROUP BY ALL
