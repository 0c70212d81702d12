"""Tests for the grantlake library."""
