"""Generic DataFrame transformations that don't depend on any particular table."""
