"""Models trained with Spark on filings and manually labeled data."""
