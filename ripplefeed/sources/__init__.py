"""Readers for input tables and storage for working tables in a shared directory."""
