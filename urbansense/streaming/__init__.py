"""Incremental forms of the studies, kept current while new rows arrive."""
