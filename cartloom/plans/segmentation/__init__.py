"""Customer features, clustering and segment validation."""
