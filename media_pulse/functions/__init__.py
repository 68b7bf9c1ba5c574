"""Column expressions and constant word lists shared by the operators."""
