"""Jobs: read a store, run operators, and (for the load jobs) write tables."""
