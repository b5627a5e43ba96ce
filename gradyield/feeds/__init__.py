"""Parsing and cleaning of landed input for the four feeds. Persistence is handled by ``plans``."""
