"""Readers and writers for files, the price store, the remote service and databases."""
