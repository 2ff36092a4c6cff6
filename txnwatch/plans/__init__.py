"""Batch jobs: each takes a session and the folder holding the input tables,
reads what it needs and returns its result as a DataFrame."""
