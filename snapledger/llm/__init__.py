"""Text corpus preprocessing for language model training: filtering, deduplication, decontamination and mixing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise, each operator

* preserves all input rows and columns and adds result columns, overwriting any with the same name;
* processes texts without truncation and treats null text as empty;
* returns an empty DataFrame with the normal output schema for empty input.
"""

from pyspark import cloudpickle

import snapledger

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(snapledger)
