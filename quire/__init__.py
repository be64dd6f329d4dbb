"""quire: a PySpark engine for loading, cleaning and analysing poem corpora.

The corpus is three stored tables (``authors``, ``poems``, ``poem_lines``) plus
the raw inputs of a load (``author_catalog``, ``title_catalog``, ``responses``)
and a ``stop_words`` list.  Every operator is a function from DataFrames to a
DataFrame built from Spark SQL expressions, so Catalyst plans, prunes and
distributes the work; ``quire.plans`` wires the operators to stored tables.
"""

__version__ = "0.1.0"
