"""Incremental CSV exports of new and changed rows in the analysis tables."""
