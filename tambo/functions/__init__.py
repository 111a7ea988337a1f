"""Column expressions: text clean-up, cell parsing, exact statistics, calendar parts and stages."""
