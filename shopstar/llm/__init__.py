"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``), pages or conversations; ``queries`` applies
them to whole tables with production parameters.
"""
