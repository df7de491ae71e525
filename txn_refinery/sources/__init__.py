"""Readers, writers and the parser for landed batch files."""
