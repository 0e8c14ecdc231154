"""Column expressions and key numbering shared by every model."""
