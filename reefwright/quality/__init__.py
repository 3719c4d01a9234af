"""Detect and repair data quality issues that distort the risk snapshot."""
