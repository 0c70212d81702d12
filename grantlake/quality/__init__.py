"""Data-quality checks on awards, landed files and portals."""
