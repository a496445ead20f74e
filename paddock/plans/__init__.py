"""Schemas, query plans and the full rebuild job for the six data marts."""
