"""Column expressions, embedders and scorers."""
