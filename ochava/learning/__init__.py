"""Machine learning models for listing prices, conditions, districts and market segments."""
