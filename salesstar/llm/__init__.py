"""Operators that prepare text corpora for language-model training.

They remove repeated text, find near copies, identify languages, find secrets,
fingerprint documents, search embeddings, mix sources, pack sequences and count
tokens.  Every operator takes and returns DataFrames; :mod:`salesstar.llm.queries`
applies each to the tables of a folder.
"""
