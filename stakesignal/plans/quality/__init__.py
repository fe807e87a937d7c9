"""Data quality checks for the input and reliability checks for the resulting scores."""
