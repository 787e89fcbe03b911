"""Structured Streaming jobs that keep stored datasets current as feed files land."""
