"""Corpus preparation for language-model training: tokens, mixing, near duplicates, quality and clean-up."""
