"""Score, screen and research public insider-ownership filings (Forms 3, 4 and 5) on Spark."""

__version__ = "0.1.0"
