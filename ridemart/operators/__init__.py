"""Reusable DataFrame operators: typing, dimension building, lookups, aggregation, checks."""
