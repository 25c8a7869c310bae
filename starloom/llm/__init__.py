"""Text preprocessing for language model training: filtering, deduplication, scoring, packing and sharding.

The operators take documents with ``doc_id`` and ``text`` columns and handle edge cases consistently: null
text is treated as empty, ids may be null or duplicated, every input row is a separate document, and an
output column replaces an input column of the same name. Nothing else in the library depends on this package.
"""

from starloom.session import pickle_module_by_value

pickle_module_by_value(__name__)
