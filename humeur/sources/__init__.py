"""Readers for the project's tables, the raw feed and lexicon files."""
