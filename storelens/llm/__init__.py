"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies the operators
to a data folder. Nothing else in the library imports this subpackage.

* ``exact_dedup``      -- one copy of every text, judged without blanks.
* ``chat``             -- conversations to training strings with a loss mask, and back.
* ``decontamination``  -- test items found inside documents.
* ``mixing``           -- sources mixed by temperature, with whole-block repetition.
* ``language_id``      -- a byte convolutional network that names a text's language.
* ``toxicity``         -- a gapped string-kernel classifier for insults.
* ``jaccard``          -- documents linked by the share of word n-grams they have in common.
* ``perplexity``       -- a Kneser-Ney word model counted over the corpus.
* ``repeats``          -- long byte strings that occur earlier in the corpus.
* ``personal_data``    -- e-mail, network, card and phone spans.
* ``runs``             -- words that a text repeats periodically.
* ``url_rules``        -- verdicts on URLs from rules for hosts and paths.
* ``manifest``         -- a Merkle tree over all documents, with proofs.
"""
