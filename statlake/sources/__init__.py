"""Readers and writers: landed tables, CSV exports, the JSON feature store and the metric store."""
