"""Column-level building blocks: envelope decoding, changelog expansion, hashing."""
