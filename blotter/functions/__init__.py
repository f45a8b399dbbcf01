"""Column-level expressions: cleaning, text scoring and map projection."""
