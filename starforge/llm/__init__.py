"""Corpus preparation for language-model training: tokens, duplicates, quality, mixing."""
