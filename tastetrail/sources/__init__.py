"""Data sources: raw files, archive tables and replay of the archive as raw input."""
