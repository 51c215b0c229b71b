"""Structured Streaming loads: landing new feed files and incremental warehouse loads."""
