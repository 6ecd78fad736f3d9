"""Column expressions for text normalization, type conversion, CSV parsing and coordinates."""
