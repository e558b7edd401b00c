"""Jobs that prepare text for training language models, and vector search.

Each module holds one operator that works on any DataFrame with an id and a
text (or vector) column; ``jobs`` applies them to the tables of a folder.
"""
