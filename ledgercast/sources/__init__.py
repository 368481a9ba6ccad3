"""Readers and writers for the standard tables, various file formats, date-partitioned logs and versioned tables."""
