"""Batch jobs over decoded feeds and raw frames: dashboards, analytics, captures and data-quality reports."""
