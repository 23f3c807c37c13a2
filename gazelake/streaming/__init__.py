"""Incremental jobs over export lines as they arrive."""
