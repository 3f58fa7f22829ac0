"""The warehouse's jobs: decoding, history, facts, reports, export checks,
log analytics and the whole-warehouse load."""
