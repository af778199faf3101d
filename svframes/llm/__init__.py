"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""

from svframes.workspace import pickle_module_by_value

pickle_module_by_value(__name__)
