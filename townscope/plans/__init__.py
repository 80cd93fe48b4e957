"""Jobs that read from stores, apply operators and models, and write tables."""
