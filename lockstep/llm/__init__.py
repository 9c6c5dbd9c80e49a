"""Training-data preparation: quality, language, deduplication, mixing, packing, archives and search."""
