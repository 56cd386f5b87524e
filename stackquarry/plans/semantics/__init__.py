"""Semantic analysis of programs and edits: vocabulary, embeddings and template diffs."""
