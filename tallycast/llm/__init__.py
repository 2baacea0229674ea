"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` runs them on a directory of tables.
Unless documented otherwise, an operator preserves all input rows and columns, and any column it
adds overwrites an input column of the same name.
"""
