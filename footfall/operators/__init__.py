"""Reusable DataFrame operators: parsing, lookups, ranking, ordering, sessions and graphs."""
