"""Keyword genre classification with an LLM, called from the executors and cached per keyword."""
