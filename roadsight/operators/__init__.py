"""Reusable DataFrame operators: dedup, gap-free ids, spatial joins, components."""
