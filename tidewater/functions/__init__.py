"""Column expressions: change-record codecs, calendar keys and text rules."""
