"""Jobs that turn a document collection into language-model training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a data folder.
"""
