"""Models that are trained on stored feeds, persisted, and reloaded for inference."""
