"""Operators that turn a raw text crawl into training data."""
