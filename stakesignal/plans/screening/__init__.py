"""Filter the scored table and build ranked lists, summary metrics and profiles from the results."""
