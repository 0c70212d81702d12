"""End-to-end jobs that chain sources, models and sinks."""
