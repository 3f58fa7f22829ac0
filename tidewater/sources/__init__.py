"""Readers for the change log and the full exports, and the warehouse store."""
