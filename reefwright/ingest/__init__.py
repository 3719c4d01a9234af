"""Ingestion: build messages from the zone catalogue and the temperature service, and decode them into readings."""
