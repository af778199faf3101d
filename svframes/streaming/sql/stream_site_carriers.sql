-- uses: recall_records
SELECT chrom, pos, end_pos, alt_allele, count(*) AS n_samples, count(*) FILTER (carrier) AS n_carriers,
    count(*) FILTER (gt = '1/1') AS n_hom_alt, avg(carrier::INT) AS carrier_share
FROM recall_records
GROUP BY ALL
