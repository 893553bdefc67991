"""Data warehouse layer: fact and dimension tables, analytics views, marts and reports."""
