"""Operators for building text corpora: filtering, de-duplication, tokenising, scoring, sharding, search."""
