"""Prepare text and embeddings for language model training.

==================  ==========================================================================
``language``        Detects the language of texts and of spans in mixed-language texts.
``jaccard_join``    Finds near-duplicates by word n-gram similarity.
``repeats``         Removes long duplicate passages.
``embedding_dedup`` Finds near-duplicates by embedding similarity.
``neighbours``      Searches embeddings for nearest neighbours.
``mixing``          Interleaves sources at target weights.
``token_counts``    Counts tokens with a public tokenizer.
``bpe``             Encodes and decodes byte-level BPE.
``chat``            Formats conversations and computes loss masks.
``sharding``        Shuffles rows into shards and writes them.
==================  ==========================================================================

``queries`` applies each module to a directory of tables. Functions that run on executors are pickled by value,
so executors need the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
