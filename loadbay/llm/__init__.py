"""Transformations that prepare a text corpus for LLM training. Nothing else in the library imports them."""
