"""Preparing text corpora for language-model training.

Every module holds one operator that takes and returns DataFrames, and a
function of ``(spark, folder)`` that applies it to the ``documents`` table of
a folder:

* ``quality``        -- line-labelling conditional random field, document quality
* ``mixing``         -- entropy balancing of sources to target word counts
* ``token_counts``   -- unigram token counts over a trie of distinct words
* ``personal_data``  -- patterns plus boosted trees that find personal data
* ``exact_copies``   -- Grace hash removal of exact copies
* ``suffix_repeats`` -- suffix sorting to remove repeated byte strings
* ``benchmark_leaks``-- template matching against benchmark questions
* ``repeated_lines`` -- removal of sentences repeated across documents
* ``near_copies``    -- n-gram Jaccard join with Bayesian pruning
* ``token_files``    -- binary token-id files with a perfect-hash index
* ``quality_rules``  -- a ledger of rules failed as bits, policies over it
* ``token_alignment``-- how the tokens of two tokenizers overlap, as-of merges
* ``spelling_variants`` -- words one letter apart, found by rare letter pairs
"""
