"""Sinks: catalogue tables, delimited folders and relational tables."""
