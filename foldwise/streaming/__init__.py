"""Structured Streaming utilities for table replay and incremental upserts."""
