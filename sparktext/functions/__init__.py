"""Column expressions: hashing, tokenizers, array helpers and numerics."""
