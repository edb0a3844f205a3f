"""Batch writers and the keyed table."""
