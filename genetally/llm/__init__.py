"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. In addition to numpy and pyarrow, it requires
`tokenizers`, `xxhash` and `pyahocorasick` on the executors.
"""
