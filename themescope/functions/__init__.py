"""Column expressions: text normalisation, emoji detection, similarity."""
