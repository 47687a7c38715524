"""Readers and writers for the landed tables, topics and window stores."""
