"""Reusable DataFrame operators that the plans compose."""
