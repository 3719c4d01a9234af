"""Restoration planning: optimal budget allocation across zones and the reports derived from it."""
