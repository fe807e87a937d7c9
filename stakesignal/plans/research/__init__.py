"""Prospect research: list matching, name variants, lookalikes and regional summaries."""
