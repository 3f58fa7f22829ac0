"""Generic table operators: keyed sequence scans, type-2 history, latest-row
upserts, snapshot diffs and data-quality rules. They take column names, so they
work on any table."""
