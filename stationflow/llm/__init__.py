"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Input schemas are (doc_id, text) for documents, (vec_id, embedding) for embeddings and (page_id, url, html) for web
pages. Ids are integers. Extra columns are ignored unless an operator documents that it passes them through, in
which case an output column overwrites any input column of the same name.
"""
