"""Duration, lateness and speed models, fitted on aggregates and scored with broadcast joins."""
