"""Column expressions for time buckets, trade values, row IDs, JSON parsing and the wire format."""
