"""Reusable DataFrame transformations that are independent of any particular dataset."""
