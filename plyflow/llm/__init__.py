"""Text corpus preparation for language models: filtering, deduplication, vector search, mixing and tokenization.

Nothing else in the library depends on this package.
"""
