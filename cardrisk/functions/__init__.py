"""Column expressions and scalable building blocks used by the operators."""
