"""Preparation of text corpora for language-model training: filters, dedup, scoring, mixing and file formats."""
