"""Column expressions and the NumPy routines used by scoring tasks."""
