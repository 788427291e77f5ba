"""Preparation of text corpora for training language models: web archives, filters, copies, personal data, tokens, packing."""
