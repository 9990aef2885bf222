"""Structured Streaming jobs: feeds applied continuously, link counts and the top ten kept current."""
