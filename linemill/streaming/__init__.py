"""Structured Streaming jobs that update results incrementally and resume after a restart."""
