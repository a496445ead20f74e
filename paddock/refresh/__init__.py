"""Incremental refresh of stored tables, recomputing only the days, horses or groups affected by feed updates.

Every refresh is idempotent and produces the same table as a full rebuild.
"""
