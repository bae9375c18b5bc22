"""Text corpus preprocessing for language model training.

Ten operators, one per module, clean, filter, search and serialise documents. ``queries`` applies
each to a directory of tables. Nothing else in the library depends on this package.
"""
