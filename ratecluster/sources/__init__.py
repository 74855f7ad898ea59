"""Readers for the typed tables and the raw headerless line formats."""
