"""Read-only analyses of the loaded events and rates."""
