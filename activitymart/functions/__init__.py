"""Column expressions: type conversion, time arithmetic, keys, counts and text parsing."""
