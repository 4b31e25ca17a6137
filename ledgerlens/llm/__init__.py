"""Prepare a text corpus for training language models: filter, deduplicate, tokenise and shard it.

Nothing else in the library depends on this subpackage. See ``README.md`` in this folder for usage.
"""
