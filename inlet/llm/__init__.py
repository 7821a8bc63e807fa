"""Training-data operators: deduplication, tokenising, packing, filtering and fingerprints."""
