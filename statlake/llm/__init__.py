"""Operators for preparing language-model training data, each a job over whole tables."""
