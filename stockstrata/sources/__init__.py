"""Raw source definitions and readers."""
