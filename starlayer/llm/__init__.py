"""Operators for preparing language-model training data at scale.

Each module holds one operator with a general interface; ``queries`` applies them to
the tables ``documents``, ``embeddings`` and ``benchmark`` of a folder.
"""
