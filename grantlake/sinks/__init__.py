"""Writers that replace existing output only after the new output is fully written."""
