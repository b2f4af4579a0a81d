"""Batch jobs that modify a warehouse. Each is idempotent and publishes its writes atomically."""
