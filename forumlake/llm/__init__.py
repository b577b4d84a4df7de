"""Preparation of language-model training data: cleaning, de-duplication, search, archives and packing."""
