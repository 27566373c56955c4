"""Reusable table operators: distributed ranking, graph algorithms, similarity joins."""
