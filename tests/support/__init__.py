"""Test data, assertion helpers, and single-process reference implementations of the jobs."""
