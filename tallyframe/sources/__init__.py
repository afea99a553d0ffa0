"""Readers, writers, monthly ingestion and export of stored summaries."""
