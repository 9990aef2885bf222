"""Batch jobs that apply feeds to forum state: saves, imports by name and link appends."""
