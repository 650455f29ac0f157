"""Preparing documents as training text: filtering, deduplication, mixing,
language and licence labels, personal data, fingerprints and tokens.

Each module holds one operator that takes a DataFrame of documents and names
of its columns; ``jobs`` applies them to the ``documents`` table of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so only
# the machine that starts the job needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
