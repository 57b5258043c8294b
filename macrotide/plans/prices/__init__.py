"""Analyses of retail price observations."""
