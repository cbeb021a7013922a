"""Operators that turn a crawl of documents and web pages into language-model training data."""
