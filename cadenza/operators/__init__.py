"""Reusable DataFrame operators for star-schema reporting."""
