"""Joins, running aggregates and similarity searches that stay parallel under key skew."""
