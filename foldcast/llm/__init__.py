"""Text preprocessing for LLMs: filtering, deduplication, PII handling, tokenisation and sharding.

Nothing else in the library depends on this package.
"""
