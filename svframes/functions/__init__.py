"""Column expressions for text, genotypes, calls, annotations and repeat markers."""
