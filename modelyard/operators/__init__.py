"""Generic DataFrame transformations that don't depend on any specific table."""
