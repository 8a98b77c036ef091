"""Readers and writers for files, catalog tables, databases, topics, archives and versioned tables."""
