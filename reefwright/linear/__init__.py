"""Validate and solve tables of general linear programs, and check candidate points for feasibility."""
