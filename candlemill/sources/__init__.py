"""Readers and writers for input tables, the landing directory, stored layers and the catalog."""
