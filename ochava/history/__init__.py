"""Listing history reconstructed from repeated observations in the bronze layer."""
