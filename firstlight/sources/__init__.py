"""Readers for the dumps, lookups, histories and dictionaries, all with declared schemas."""
