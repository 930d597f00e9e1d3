"""Scalar column functions: number reading and text rendering."""
