"""LLM training data preparation: text extraction, filtering, deduplication and mixing."""

from ochava.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
