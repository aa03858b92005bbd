"""Preparation of language-model training data: cleaning, deduplication, encoding and packaging as Spark jobs."""
