"""Input readers and storage for tables, models and reports."""
