-- uses: segment_members
SELECT strain, coalesce(sum((stop_pos - start_pos) * n_strains) FILTER (n_strains > 1), 0)::BIGINT AS sharing,
    row_number() OVER (ORDER BY sharing DESC, strain) AS sharing_rank
FROM (SELECT DISTINCT unnest([strain1, strain2]) AS strain FROM renamed_matches)
LEFT JOIN segment_members USING (strain)
GROUP BY strain
