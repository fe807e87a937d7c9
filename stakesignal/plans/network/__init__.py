"""Relationships between owners and companies: joint filings, board interlocks and shared identities."""
