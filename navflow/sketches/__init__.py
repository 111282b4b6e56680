"""Approximate aggregations using sketches and sampling."""
