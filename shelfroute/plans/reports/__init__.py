"""Read-only reports on the collection, circulation and the fleet."""
