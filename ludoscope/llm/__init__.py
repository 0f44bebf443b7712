"""Preparing text corpora for language-model training: mixing, filtering,
labelling, tokenizing, searching and de-duplicating documents at scale."""
