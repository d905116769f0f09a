"""Column expressions shared by the operators: exact ratios and text renderings."""
