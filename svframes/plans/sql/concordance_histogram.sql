-- uses: strain_concordance
SELECT zoom, floor((1000000 - discordance) / width)::BIGINT AS bin_no, same_isotype,
    floor((1000000 - discordance) / width) * width / 1000000 AS bin_start, count(*) AS n_pairs
FROM strain_concordance, (VALUES ('full', 250), ('near', 25)) AS zooms(zoom, width)
WHERE discordance IS NOT NULL AND (zoom = 'full' OR discordance BETWEEN 0 AND 10000)
GROUP BY ALL
