"""Operators that turn crawled text into training data for language models.

Each module holds one operator as functions on DataFrames, and a job of
``(spark, root)`` that applies it to a table under ``root``:

- ``chat_format``: chat turns with typed parts to training text with a loss mask
- ``line_quality``: cleaning line by line, then rejecting gutted documents
- ``vantage_search``: nearest neighbours through vantage-point trees per shard
- ``secret_ownership``: credentials, told from copied examples by who holds them
- ``page_text``: main text of web pages by boosted trees over DOM nodes
- ``window_packing``: documents packed into fixed token windows
- ``fragment_codec``: byte-pair encoding of independently encodable fragments
- ``compressed_language``: language by compression against sample dictionaries
- ``shard_balance``: groups of equal texts spread evenly over shards
- ``shingle_join``: groups of near copies by exact Jaccard similarity
- ``simhash_trie``: groups of near copies by fingerprints, joined in binary tries
- ``conversation_trie``: what conversations share from their beginning, with sums per
  subtree; ``list_ranking`` orders the tour that gives them
- ``token_alignment``: how the tokens of two vocabularies share the bytes of a text
"""
