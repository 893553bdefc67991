"""Storage for results and intermediate data on any file system that Spark supports."""
