"""Generic DataFrame operators. All are independent of the listing schema and tolerate key skew."""
