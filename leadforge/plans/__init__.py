"""Whole jobs: each reads the named tables of a folder and returns its result DataFrame."""
