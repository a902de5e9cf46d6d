"""Operators that prepare text corpora, conversations, web pages and vectors for language-model training."""
