"""Preparing text and vectors for language-model training: quality scores,
duplicate removal, mixing, packing, page extraction and vector search."""
