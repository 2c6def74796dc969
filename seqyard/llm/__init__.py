"""Operators and jobs that turn crawled documents into training data for language models."""
