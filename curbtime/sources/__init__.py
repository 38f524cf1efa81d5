"""Readers for external data sources: monthly trip files, the zone CSV and exported tables."""
