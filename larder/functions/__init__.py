"""Column builders for cleaning, parsing and hashing delivered values."""
