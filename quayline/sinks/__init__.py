"""Sinks for writing and publishing job output tables."""
