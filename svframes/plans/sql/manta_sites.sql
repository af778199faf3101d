-- uses: distinct_calls
WITH counted AS (
    SELECT * FROM distinct_calls WHERE call_set = 'manta'
    QUALIFY call_id = max(call_id) OVER (PARTITION BY chrom, pos, sample_name)
), anchored AS (
    SELECT *, first(ref_allele) OVER (PARTITION BY chrom, pos ORDER BY length(ref_allele) DESC, ref_allele) AS site_ref
    FROM counted
), extended AS (
    SELECT *,
        [alt || if(regexp_full_match(alt, '[A-Za-z]+'), substr(site_ref, length(ref_allele) + 1), '')
            FOR alt IN string_split(alt_allele, ',')] AS own_alts
    FROM anchored
), sites AS (
    SELECT chrom, pos, site_ref, count(*) AS n_samples, flatten(list(own_alts ORDER BY sample_name)) AS all_alts,
        first(call_id ORDER BY sample_name) AS first_call_id
    FROM extended GROUP BY ALL
), united AS (
    SELECT *, list_filter(all_alts, lambda alt, i: list_position(all_alts, alt) = i) AS alts FROM sites
), cells AS (
    SELECT united.*, sample_name,
        array_to_string(list_transform(indexes, lambda k, i:
            coalesce(if(k = 0, 0, list_position(alts, own_alts[k]))::TEXT, '.')
            || substr(regexp_replace(gt, '[^/|]', '', 'g'), i, 1)), '') AS cell
    FROM united
    CROSS JOIN (SELECT DISTINCT sample_name FROM counted)
    LEFT JOIN extended USING (chrom, pos, sample_name)
)
SELECT chrom, pos, site_ref AS ref_allele, array_to_string(alts, ',') AS alt_allele, n_samples, first_call_id,
    list(coalesce(cell, './.') ORDER BY sample_name) AS cells
FROM cells GROUP BY ALL
