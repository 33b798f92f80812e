"""Operators that turn raw text into language-model training data."""
