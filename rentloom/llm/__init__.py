"""Prepare text corpora for training language models: filter, deduplicate, tokenize and pack.

Nothing else in the library depends on this package.
"""

from rentloom import limits
from rentloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(limits.__name__)
