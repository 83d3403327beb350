"""Readers for the raw tables: YAML profile corpora and the client logs."""
