"""Preparing a text corpus for language-model training.

Each module holds one operator over a table of documents (doc_id, text, lang,
source, n_chars) or of vectors:

    pii          find personal data, with boosted trees over candidate spans
    sharding     shuffled shards from a keyed permutation of row numbers
    packing      token sequences of fixed length, packed best-fit-decreasing
    mixing       sample sources to target weights by Pareto order sampling
    toxicity     score texts with a learned, weighted lexicon
    quality      quality rules whose thresholds adapt to language and source
    vectors      exact top-k inner products by branch and bound
    near_dups    groups of near-identical documents
    line_dedup   drop lines that many documents share, reversibly
    bpe          byte-level BPE encoding and decoding
    archives     web archives in ZIP files, written and read by byte ranges
    search       ranked search over bit-sliced Bloom signatures
    alignment    which tokens of two tokenizers correspond

`jobs` runs each of them over the tables of a folder.
"""
