"""Reusable DataFrame operators: positions, model selection, scoring and SGD."""
