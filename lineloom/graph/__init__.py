"""Graph algorithms for multi-hop lineage analysis."""
