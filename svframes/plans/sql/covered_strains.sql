SELECT strain, min(isotype) AS isotype, max(coverage) AS coverage
FROM strains
WHERE coverage > 20 AND NOT isnan(coverage)
GROUP BY strain
