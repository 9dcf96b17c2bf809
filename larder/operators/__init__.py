"""Reusable DataFrame operators: keep-latest, merge, replay, checks, graphs."""
