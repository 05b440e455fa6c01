"""Jobs that prepare text corpora and embeddings for language-model training.

Every module holds one operator over DataFrames; ``corpus_jobs`` applies them to the tables
``documents``, ``pages`` and ``embeddings`` of a folder.
"""
