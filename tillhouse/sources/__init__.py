"""Readers for the retailers' source files, and readers and writers for lakehouse tables."""
