"""Preparation of text corpora for training: tokenizers, near-duplicate and
repeated-text removal, quality and toxicity scores, licence search, ranked search
and sequence packing over a table of documents.

Each module holds one operator with its own general interface, and one function of
(session, folder) that applies it to the folder's ``documents`` table.
"""
