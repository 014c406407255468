"""Typing rules for landed text."""
