"""Prepare text for training language models: filter, deduplicate, mix, format, pack and store it.

Nothing else in the library imports this package. It requires `tokenizers`, `xxhash` and `zstandard`.
"""
