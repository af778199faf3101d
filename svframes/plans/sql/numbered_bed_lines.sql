-- uses: export_caller_bed
SELECT row_number() OVER (ORDER BY start_pos, lead_call_id, caller_label) AS bed_id, *, gene_id AS transcript
FROM export_caller_bed
