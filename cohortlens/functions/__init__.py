"""Column expressions and aggregate kernels shared by the operators."""
