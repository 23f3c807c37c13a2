"""Training-data operators: scoring, de-duplication, mixing, tokenising and search over text corpora."""
