"""Operators that turn raw pages and documents into language-model training data."""
