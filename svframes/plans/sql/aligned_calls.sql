SELECT *
FROM sv_calls
WHERE sample_name IN (SELECT sample_name FROM sample_manifest WHERE file_name = sample_name || '.bam')
    AND sample_name IN (SELECT sample_name FROM sample_manifest WHERE file_name = sample_name || '.bam.bai')
