"""DataFrame -> DataFrame operators: measure selection, projections, aggregates, checks."""
