"""Operators that turn raw web text into training data: filters, deduplication, mixing, tokens."""
