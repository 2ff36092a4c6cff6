"""Operators of a training-data pipeline over documents, vectors, messages and web archives."""
