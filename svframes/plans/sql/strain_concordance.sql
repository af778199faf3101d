-- uses: covered_strains
WITH compared AS (
    SELECT *, false AS is_added FROM strain_pairs
    WHERE strain_i IN (SELECT strain FROM covered_strains) AND strain_j IN (SELECT strain FROM covered_strains)
), single AS (
    (SELECT unnest([strain_i, strain_j]) AS strain FROM compared
        EXCEPT SELECT unnest([strain_i, strain_j]) FROM compared WHERE discordance < 700)
    UNION SELECT 'LSJ1'
)
SELECT strain_i, strain_j, discordance, (1000000 - discordance) / 1000000 AS concordance,
    discordance < 700 AS same_isotype, is_added
FROM (FROM compared UNION ALL SELECT strain, strain, 0, true FROM single)
