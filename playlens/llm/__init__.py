"""Text-corpus operators: language, duplicates, quality, leakage, mixing, sharding and encoding."""
