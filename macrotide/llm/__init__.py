"""Text corpus preprocessing for language model training.

Operators take DataFrames and read only their documented columns, so extra columns have no effect.
:mod:`macrotide.llm.queries` applies the operators to a data directory.
Nothing else in the library depends on this subpackage.
"""
