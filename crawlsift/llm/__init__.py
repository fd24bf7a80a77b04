"""Preparation of training data for language models.

One module per job: exact copies, near copies of texts and of embeddings, quality scores, source
mixing, subword encoding, token counts, secret scans, token files and URL rules. ``queries`` applies
each job to the tables of a folder.
"""
