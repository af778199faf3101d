SELECT * FROM caller_vcf_lines
