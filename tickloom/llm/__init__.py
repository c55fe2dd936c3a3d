"""Text preprocessing for LLM training: filtering, deduplication, packing and token files.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
process texts of any length without truncation, treat null text as empty, and return an empty result
for empty input. Other columns never affect a result, regardless of their names.

The classifiers and the URL filter evaluate each row independently. The other operators identify
documents by ID, so they first apply ``corpus.deduplicate_by_id``, which keeps one row per ID and
drops rows with a null ID.
"""
