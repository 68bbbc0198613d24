"""Column expressions and small per-row codecs shared by the operators."""
