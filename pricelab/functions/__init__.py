"""Column expressions and aggregate formulas shared by the operators."""
