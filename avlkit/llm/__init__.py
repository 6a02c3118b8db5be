"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents (doc_id, text, lang, source,
n_chars) or web pages (page_id, url, html). Nothing else in the library imports this
subpackage.
"""
