"""Preparing documents, vectors and conversations for language-model training."""
