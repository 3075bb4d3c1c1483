"""Validate changes to the stored tables and apply the accepted ones."""
