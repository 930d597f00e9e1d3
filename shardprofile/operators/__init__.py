"""Aggregation operators: profiles, partial profiles and their merge."""
