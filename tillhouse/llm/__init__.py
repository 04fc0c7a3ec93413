"""Text corpus preparation for language model training: selection, deduplication, scrubbing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Other columns may have any name.
Each text is processed as a whole. A Python worker needs about 200 MB, plus up to 70 times the size of its longest text.
"""
