"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. They
read only their documented columns, so extra columns cannot cause name conflicts. Nothing else in
the library depends on this package.
"""
