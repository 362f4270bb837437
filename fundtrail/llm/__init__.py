"""Operators that turn a corpus of documents into training data for a language model.

The rest of the library does not depend on this package. See ``corpus`` for the assumptions that
all operators make about the documents table.
"""
