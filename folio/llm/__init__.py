"""Operations that turn a corpus of raw documents into language-model training data.

Each module holds one operation: quality rules, line and near-duplicate
removal, secret scans, URL lists, toxicity, language-model scores,
fingerprints, tokenisation and sequence packing.  They take a ``documents``
table (``doc_id``, ``text`` and any further columns) and work on whole texts.
"""
