"""Operators for preparing text corpora as language-model training data.

Each module holds one operator with its own general interface; ``jobs`` binds
the operators to a folder of tables.  Nothing else in the library imports this
subpackage.

* ``quality`` - trained quality filter with repetition and length rules.
* ``toxicity`` - toxic passages and document scores.
* ``privacy`` - replaces personal data and secrets by surrogates.
* ``jaccard_join`` - exact set-similarity join on word shingles.
* ``repeats`` - removes repeated byte passages across documents.
* ``fingerprints`` - one-permutation MinHash fingerprints.
* ``sharding`` - Hilbert-curve ordered shards.
* ``token_files`` - entropy-coded token files.
* ``byte_bpe`` - byte-level BPE encoding and decoding.
* ``packing`` - packs documents into fixed-length sequences.
* ``manifest`` - Merkle digest of a dataset with a proof for every row.
* ``alignment`` - which tokens of two tokenizers stand for the same text.
* ``ngram_model`` - Kneser-Ney language model that scores texts.
"""
