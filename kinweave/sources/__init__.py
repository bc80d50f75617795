"""Readers and writers for delimited files, stored tables and saved models."""
