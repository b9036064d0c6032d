"""Operators for preparing text corpora: filtering, deduplication, decontamination, tokenizing, formatting."""
