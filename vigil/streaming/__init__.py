"""Structured Streaming alerts and incremental maintenance of the analyses' outputs."""
