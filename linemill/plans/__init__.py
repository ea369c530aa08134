"""Execution planning helpers for broadcasting, salting and lineage truncation."""
