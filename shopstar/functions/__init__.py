"""Column expressions: surrogate keys, calendar attributes and type conformance."""
