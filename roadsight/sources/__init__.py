"""Readers for the raw inputs, writers for exports, and the table store."""
