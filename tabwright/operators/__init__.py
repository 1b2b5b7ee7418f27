"""Reusable DataFrame transformations. They take column names as arguments and contain no dataset-specific logic."""
