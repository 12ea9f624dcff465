"""Prepare text for training language models. Nothing else in riskcube depends on this package.

* Ingestion: ``url_filter``, ``html_text``.
* Language identification and quality filtering: ``language``, ``quality``.
* Deduplication: ``near_duplicates`` (with ``minhash`` and ``components``), ``repeats`` (with ``suffix_ranks``).
* Training input: ``mixing``, ``bpe``, ``training_shards``.
* Similarity search: ``top_k``.
* ``queries`` runs each operator on a directory of standard tables; ``frames`` and ``vocabularies`` are shared helpers.

Operators that add columns return one output row per input row, including duplicates. The output starts with
the passthrough columns listed in ``keep`` (all input columns by default), except any that are replaced by an
added column of the same name. No other column names are reserved.
"""
