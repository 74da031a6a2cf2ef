"""Derive, publish and analyse data warehouse lineage with Apache Spark."""
