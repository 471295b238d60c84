"""Incremental profiles of extracts that arrive as a stream of files."""
