"""Market analytics on the silver layer: prices by location and time, yields, indices, valuations."""
