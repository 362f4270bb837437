"""Storage layer: the holdings store, keyed tables, published outputs and staging tables."""
