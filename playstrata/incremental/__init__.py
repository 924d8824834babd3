"""Incremental jobs that update the layers from new deliveries and track change history."""
