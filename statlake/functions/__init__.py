"""Reusable column expressions and scales."""
