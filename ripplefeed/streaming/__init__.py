"""Restartable streaming jobs that incrementally update materialized tables."""
