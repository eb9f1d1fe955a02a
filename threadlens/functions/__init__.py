"""Column expressions: text cleaning, surrogate keys, time and labels."""
