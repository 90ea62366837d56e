"""Column expressions: cleaning, parsing and text analysis."""
