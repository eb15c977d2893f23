"""Operators that turn raw text, conversations and embeddings into training data."""
