"""Incremental and streaming maintenance of the warehouse."""
