"""Clickstream datasets of navigation between online encyclopedia articles, built on Spark."""

__version__ = "0.1.0"
