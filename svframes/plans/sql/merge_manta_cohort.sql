-- uses: manta_sites
SELECT chrom, pos, ref_allele, alt_allele, n_samples, array_to_string(cells, ',') AS genotypes FROM manta_sites
