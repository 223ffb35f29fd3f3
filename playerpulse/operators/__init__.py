"""Reusable projections, joins, aggregates and size-checked broadcasts."""
