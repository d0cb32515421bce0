"""Propagate row changes, including deletes, from a versioned source into independent derived tables."""

__version__ = "0.1.0"
