"""Text and web-page preparation for language-model training corpora.

Each module holds one operator on DataFrames; ``corpus_jobs`` applies them to the stored tables.

* ``warc_bundles``    - WARC records in seekable Zstandard bundles, with revisit records for copies
* ``quality_rules``   - word and line statistics, and an n-gram likelihood ratio against trusted text
* ``near_copies``     - SimHash fingerprints, their links and connected groups
* ``language_id``     - rank-order n-gram profiles
* ``winnowing``       - positional document fingerprints
* ``source_mixing``   - weighted sampling of sources to token budgets
* ``page_text``       - main text of web pages by tree scoring
* ``toxicity``        - a word classifier that ignores swapped identity terms
* ``piece_tokens``    - merge-type subword encoding and decoding
* ``secret_scan``     - secrets in versioned texts, each content scanned once per rule version
* ``text_arrays``     - array views of text columns shared by the operators above
"""
