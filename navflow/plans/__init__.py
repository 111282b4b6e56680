"""Batch jobs, from building a single edition's transitions to publishing the monthly release."""
