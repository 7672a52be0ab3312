"""Column expressions for time, rounding, text, hashing, distributions and random sampling."""
