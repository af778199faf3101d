-- uses: strain_concordance
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([strain_i, strain_j]) AS strain, unnest([strain_j, strain_i]) AS other
    FROM strain_concordance WHERE same_isotype AND strain_i <> strain_j
), reached(strain, root) AS (
    SELECT strain, strain FROM covered_strains WHERE strain NOT IN (SELECT strain FROM links WHERE other < strain)
    UNION
    SELECT other, root FROM reached JOIN links USING (strain)
), labelled AS (
    SELECT strain, min(root) AS component, count(DISTINCT other) AS n_links
    FROM reached LEFT JOIN links USING (strain) GROUP BY strain
)
SELECT strain, component, count(*) OVER own AS n_strains, n_links,
    sum(n_links) OVER own = n_strains * (n_strains - 1) AS is_clique
FROM labelled
WINDOW own AS (PARTITION BY component)
