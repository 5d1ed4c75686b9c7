"""Text corpus preprocessing for language-model training.

Nothing else in airweft imports this package. Its operators take a DataFrame of documents with
``doc_id`` and ``text`` columns. A *word* is always a run of characters other than ASCII whitespace.
"""

from airweft.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
