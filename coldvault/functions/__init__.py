"""Column expressions: time windows, cutoffs, tenants and row comparison."""
