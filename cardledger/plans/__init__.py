"""Composed jobs: cleansing, publishing, loading and history over the operators."""
