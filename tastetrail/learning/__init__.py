"""Lightweight models trained on the logs and manually verified labels."""
