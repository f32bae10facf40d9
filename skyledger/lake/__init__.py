"""Inspection, dashboard views, quality checks and maintenance for the data lake of raw readings."""
