"""Column expressions: cell parsing, numbering and rounding."""
