"""Structured Streaming jobs: ingest, clean and label, score, evaluate."""
