"""Corpus preparation for language-model training: scoring, scanning, duplicate removal, mixing and packing."""
