"""Operators that turn raw web text, chats and vectors into training data for language models."""
