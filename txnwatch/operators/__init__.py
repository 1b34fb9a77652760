"""DataFrame transformations. Callers are responsible for reading and writing tables."""
