"""Readers for landed files: tables, delimited extracts, archives, segment and rate files."""
