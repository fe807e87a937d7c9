"""Readers for landed tables and ZIP archives, and storage for job outputs."""
