"""Jobs that train, persist and apply models."""
