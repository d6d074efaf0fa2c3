"""Readers and writers: the shop's tables, API pages, versioned stores and JDBC."""
