"""Column expressions and per-partition kernels used by the operators."""
