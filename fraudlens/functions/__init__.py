"""Column-level functions: parsers and seeded draws."""
