"""Reusable DataFrame transformations over call tables."""
