"""Structured Streaming: ingest delivered records continuously, keep risk
scores, alerts and summaries current, and survive restarts."""
