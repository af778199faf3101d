-- uses: renamed_matches, match_segments
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT s.chrom, segment_no, unnest([strain1, strain2]) AS strain, unnest([strain2, strain1]) AS other
    FROM match_segments s
    JOIN renamed_matches m ON m.chrom = s.chrom AND m.start_pos <= s.start_pos AND m.stop_pos >= s.stop_pos
), reached(chrom, segment_no, strain, root) AS (
    SELECT chrom, segment_no, strain, strain FROM links GROUP BY chrom, segment_no, strain HAVING strain <= min(other)
    UNION
    SELECT chrom, segment_no, other, root FROM reached JOIN links USING (chrom, segment_no, strain)
), members AS (
    SELECT chrom, start_pos, stop_pos, strain, min(coalesce(root, strain)) AS first_strain
    FROM match_segments
    CROSS JOIN (SELECT DISTINCT unnest([strain1, strain2]) AS strain FROM renamed_matches)
    LEFT JOIN reached USING (chrom, segment_no, strain)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY chrom, start_pos, first_strain) AS n_strains FROM members
