"""Operators for preparing language-model training data: text, chats, pages and their statistics."""
