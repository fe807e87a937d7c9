"""Transform raw filing rows into one scored, explained record per owner and company."""
