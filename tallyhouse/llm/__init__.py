"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

``language_id``      language identification by cross-parsing against labelled text
``warc``             reading and writing web pages as sharded WARC archives
``bpe``              byte-level BPE encoding and decoding
``licenses``         license notice detection, with coverage and spans
``substring_dedup``  removal of passages that occur more than once in a corpus
``token_counts``     incremental token counts, updated on edits without re-encoding the text
``toxicity``         toxicity scoring with two Kneser-Ney models
``jaccard_join``     near-duplicate grouping by exact Jaccard similarity of word shingles
``decontamination``  benchmark contamination detection, tolerant of word substitutions
``spot_signatures``  SpotSigs fingerprints and their similarity

Operators take a DataFrame with a ``text`` column, plus ``doc_id`` if they compare documents, and return it with
result columns added. Input columns with the same name as a result column are overwritten; the rest are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
