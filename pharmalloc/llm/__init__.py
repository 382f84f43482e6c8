"""Text-corpus operators: filtering, deduplication, tokenizing, packing and search of documents for model training."""
