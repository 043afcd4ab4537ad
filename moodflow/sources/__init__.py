"""Readers and writers for the corpus files, raw statuses and the record stream."""
