"""Column expressions and window formulas shared by the operators."""
