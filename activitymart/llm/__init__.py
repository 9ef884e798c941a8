"""Text preprocessing for LLMs: filtering, deduplication, tokenisation, packing and search."""
