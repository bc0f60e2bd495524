"""Operators that turn a corpus of documents and web pages into training data."""
