"""Readers: landing tables, raw CSV lines and CSV folders, long-form cells."""
