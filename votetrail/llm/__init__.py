"""Operators that prepare a text corpus for training a language model.

``rules``         rule ledger, versioned policies and ablations
``quality``       perplexity filter using the language model in ``kneser_ney``
``toxicity``      weakly supervised classifier built on ``voters`` and ``label_model``
``jaccard``       exact near-duplicate join using the signatures in ``segments``
``top_k``         exact inner-product search
``bpe``           join-based BPE encoding and decoding
``token_counts``  token counts cached by digest
``packing``       fixed-length training sequences, planned by ``packing_plan``
``records``       checksummed binary token files with an offset index
``sharding``      shards balanced by byte size
``jobs``          job entry points that take a SparkSession and a directory of input tables

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
