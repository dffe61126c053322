"""Scans and sinks: landed feed, stage CSV, theme summary text, JDBC."""
