"""Incremental versions of the cleaning and report jobs."""
