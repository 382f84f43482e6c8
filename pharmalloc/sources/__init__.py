"""Readers: staged tables, the landing-area catalog and raw archive records."""
