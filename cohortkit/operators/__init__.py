"""Reusable DataFrame operators: concept sets, temporal joins, evidence reduction."""
