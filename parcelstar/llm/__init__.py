"""Jobs that prepare text for training language models.

Each module holds one operator, a function of DataFrames, and the query that applies it to the
``documents``, ``conversations`` or ``embeddings`` table of a folder.
"""
