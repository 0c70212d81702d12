"""Readers for portal catalogs, record pages, downloads, API endpoints and landed files."""
