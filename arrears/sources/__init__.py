"""Readers and writers for tables, CSV directories, JSON documents and working directories."""
