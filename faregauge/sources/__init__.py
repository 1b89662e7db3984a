"""Reading raw inputs with fixed schemas, and writing and reading the stored tables."""
