-- uses: strain_concordance
WITH partners AS (
    SELECT unnest([strain_i, strain_j]) AS owner,
        unnest(if(same_isotype, [strain_j, strain_i], [strain_i, strain_j])) AS strain
    FROM strain_concordance
), own_sets AS (
    SELECT owner, list_sort(list_distinct(list_append(list(strain), owner))) AS members FROM partners GROUP BY owner
), numbered AS (
    SELECT row_number() OVER (ORDER BY min(owner)) AS group_no, members FROM own_sets GROUP BY members
), listed AS (
    FROM (SELECT group_no, unnest(members) AS strain FROM numbered) WHERE strain <> 'LSJ1'
    UNION ALL SELECT 0, 'LSJ1'
)
SELECT *, count(DISTINCT isotype) OVER (PARTITION BY group_no) AS unique_isotypes,
    count(*) OVER (PARTITION BY strain) > 1 AS strain_conflicts
FROM listed LEFT JOIN covered_strains USING (strain)
