"""lexicount: a term-frequency engine on Spark DataFrames.

Reads a corpus (text files, or a store of line rows), lowercases, scrubs and
tokenizes it, filters short tokens, integers and stop words, counts words per
corpus and per document, and ranks the most frequent ones. Every operator is
a function from DataFrame to DataFrame (or Column to Column) built from
Spark's own expressions.
"""

__version__ = "0.1.0"
