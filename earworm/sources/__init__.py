"""Readers: landed JSON responses, staged CSV files and the stored tables."""
