"""Trade-level analysis: prices, holdings, sales and attribution to joint filers."""
