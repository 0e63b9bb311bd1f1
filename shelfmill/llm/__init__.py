"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

All operators share these guarantees. See each operator's docstring for how it handles nulls, ties and duplicate rows.

* Texts are never truncated. An empty or null text is treated as having no words.
* An empty input produces an empty result with the usual schema.
* Extra input columns may have any name and never affect the result. Operators that return the input rows pass these
  columns through, except that an output column overwrites an input column of the same name.
* Results are independent of input partitioning and task retries. Intermediate tables are written to
  ``spark.checkpoint.dir``.
"""
