"""Column expressions and small table functions used by the operators."""
