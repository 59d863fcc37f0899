"""Readers for the star schema and the extract feed, and storage for results."""
