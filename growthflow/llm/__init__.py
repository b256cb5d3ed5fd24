"""Text preprocessing for language model training.

``warc``, ``derivatives``  web archives and their derived metadata and plain-text records
``url_filter``             URL allow and block rules, both listed and mined
``quality_rules``          text quality metrics with thresholds that limit false rejections
``quality_classifier``     k-nearest-neighbour classification from labelled documents
``language``               language identification from character n-grams
``toxicity``               misspelling-tolerant insult detection using a string kernel
``backoff``                perplexity scoring with an n-gram model
``near_duplicates``        grouping of exact and near duplicates
``decontamination``        detection of benchmark passages in documents
``bpe``                    byte-pair encoding and decoding
``queries``                entry points that run these operators on a data directory

Documents are rows with ``doc_id`` and ``text`` columns. Null text is treated as empty, and text is
never truncated. Other columns, regardless of name, are read only when an argument specifies them,
and functions that filter documents pass them through unchanged.
"""
