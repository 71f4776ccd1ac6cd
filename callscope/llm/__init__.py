"""Operators that prepare text for training language models, each a function over DataFrames."""
