"""Rule-based and learned sentiment scorers.

Each takes a DataFrame and a text column and adds a ``score`` between -1 and 1. They use built-in
Spark functions and need no shuffle for a lexicon of typical size.
"""
