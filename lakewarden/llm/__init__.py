"""LLM training data preparation: filtering, deduplication, scoring, formatting and packing.

Operators take documents as a DataFrame with `doc_id` and `text`. Other columns are ignored regardless of
name, and filtering operators pass them through unchanged. Nothing else in the library imports this package.
"""
