"""Reports on the typed awards and the gold star schema."""
