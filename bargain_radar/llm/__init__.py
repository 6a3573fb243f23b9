"""Operators that turn a corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Null text is treated as empty, and invalid
UTF-8 bytes are treated as replacement characters. Other columns may have any name: reports drop
them, and filters pass them through unchanged.
"""
