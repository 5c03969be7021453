"""Column expressions for cell ids, geometries, coordinate systems, JSON, numbers and timestamps."""
