"""Schemas, constraints and readers for the carrier's tables and feeds."""
