-- uses: source_matrices as read_genotype_matrices, filtered_repeat_kinship
SELECT * FROM filtered_repeat_kinship
