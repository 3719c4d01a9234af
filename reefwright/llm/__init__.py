"""Operators that turn a corpus of documents and their embeddings into language-model training data."""

from reefwright.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
