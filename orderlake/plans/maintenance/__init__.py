"""Maintenance jobs that update a stored layer without a full rebuild."""
