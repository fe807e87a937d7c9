"""Quarterly trends in scores and trading activity."""
