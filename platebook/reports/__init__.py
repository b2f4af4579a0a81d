"""Read-only analyses of the warehouse tables."""
