"""Readers and writers for edge files and the follow tables."""
