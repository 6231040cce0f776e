"""Training data preparation for language models: filtering, deduplication, scoring, tokenization and packaging."""

from tallyworks.session import register_module_by_value

register_module_by_value(__name__)
