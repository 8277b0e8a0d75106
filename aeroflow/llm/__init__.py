"""Preparing text corpora for language-model training: filters, de-duplication, token files, mixing, scoring."""
