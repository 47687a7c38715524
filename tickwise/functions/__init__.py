"""Column expressions and schemas shared by the operators."""
