"""Text preprocessing for LLM training: extract, filter, deduplicate, score and tokenize.

The rating library does not depend on this package. See `README.md` in this directory for the list
of operators. The `queries` module applies each of them to a data directory.
"""
