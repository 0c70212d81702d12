"""Warehouse layer models, defined as plain DataFrame transformations."""
