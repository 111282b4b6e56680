"""Iterative algorithms on the link, redirect and navigation graphs."""
