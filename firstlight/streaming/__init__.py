"""Structured Streaming jobs that ingest dump files. Each resumes from its checkpoint."""
