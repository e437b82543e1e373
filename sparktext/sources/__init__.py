"""Readers, validators and writers for corpora, vectors and logs."""
