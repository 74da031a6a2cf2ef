"""Lineage logic implemented as DataFrame transformations."""
