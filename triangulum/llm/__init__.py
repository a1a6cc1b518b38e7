"""Operators that prepare text, web-page and vector collections for language-model training."""
