"""Tests for the corpus tools. Vocabularies are read from the directory set in TOKENIZER_DIR."""
