"""Readers: landed tables, monthly files of several formats, manifests and transfers."""
