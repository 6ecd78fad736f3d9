"""Table schemas, keys and constraints, and the data models built from them."""
