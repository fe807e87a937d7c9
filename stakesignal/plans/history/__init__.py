"""Current versions and change history of filings, owners and trades."""
