"""Jobs over the landing layer: the warehouse, the loader, scheduled runs and named queries."""
