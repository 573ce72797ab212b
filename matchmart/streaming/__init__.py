"""Incremental jobs over the landing table read as a stream."""
