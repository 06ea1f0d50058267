"""Column-level helpers: typed defaults, hash buckets and generated keys."""
