"""Training corpus preparation: filtering, deduplication, pseudonymisation and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they preserve all input rows and columns, and an added column overwrites any existing
column of the same name.
"""
