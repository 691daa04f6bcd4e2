"""Readers, schemas and raw-text typing for the star and its feeds."""
