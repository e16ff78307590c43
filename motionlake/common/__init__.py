"""Shared helpers for files, scratch space, reshaping and joins."""
