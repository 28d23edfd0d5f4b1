"""Readers and writers for the stored tables, landing folders and outputs."""
