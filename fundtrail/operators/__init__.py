"""DataFrame transformations. Functions that take `holdings` expect `schema.HOLDINGS`."""
