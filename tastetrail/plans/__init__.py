"""End-to-end batch jobs that read, validate, transform and write data, and report results."""
