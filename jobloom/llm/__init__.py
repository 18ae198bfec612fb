"""Preparing text corpora for language-model training: one module per operator, queries.py for whole tables."""
