"""Operations for preparing language-model training data at corpus scale.

The modules work on a table of documents (an id, a text and optional source and
language columns) or of embedding vectors.  ``queries`` applies each of them to a
folder of tables.
"""
