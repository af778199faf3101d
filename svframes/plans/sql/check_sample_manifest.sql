WITH counts AS (
    SELECT sample_name, count(DISTINCT call_id) FILTER (call_set = 'manta') AS n_manta,
        count(DISTINCT call_id) FILTER (call_set = 'smoove') AS n_smoove,
        count(DISTINCT call_id) FILTER (call_set = 'recall') AS n_recall,
        count(file_name) > 0 AS listed,
        count(*) FILTER (file_name = sample_name || '.bam') > 0 AS has_bam,
        count(*) FILTER (file_name = sample_name || '.bam.bai') > 0 AS has_index
    FROM (FROM sample_manifest UNION ALL BY NAME FROM sv_calls)
    GROUP BY sample_name
)
SELECT sample_name, listed, has_bam, has_index, n_manta, n_smoove, n_recall,
    has_bam AND has_index AND n_manta > 0 AND n_recall > 0 AS ready
FROM counts
