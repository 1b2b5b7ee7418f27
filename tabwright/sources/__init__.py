"""Readers and writers for input tables, CSV, job outputs and keyed tables."""
