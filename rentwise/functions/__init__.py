"""Column expressions: JSON encoding and decoding, typing by the registry, generated keys and stamps."""
