"""Entity resolution for ads that refer to the same property."""
