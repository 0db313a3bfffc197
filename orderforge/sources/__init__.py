"""Readers for the raw extract and the published normalised tables."""
