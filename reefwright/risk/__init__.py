"""Heat risk: per-reading scores, per-zone snapshots, and temporal and spatial analysis."""
