"""Helpers for building test rows and comparing results."""
