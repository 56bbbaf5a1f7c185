"""Preparing text corpora for language-model training: operators over documents, pages and vectors."""
