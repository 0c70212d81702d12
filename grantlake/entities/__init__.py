"""Entity resolution for institutions and people."""
