"""Operators for building language-model training data from crawled text."""
