"""Reusable column and DataFrame helpers: positions, rankings, feed hygiene."""
