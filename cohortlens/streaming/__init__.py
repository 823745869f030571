"""Structured Streaming versions of the unpack, load, quarantine and monitor jobs."""
