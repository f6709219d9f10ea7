"""Incremental loads that update part of a table: individual months, daily corrections and lookup changes."""
