"""Operators for preparing and judging language-model training text."""
