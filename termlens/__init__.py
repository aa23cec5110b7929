"""Chi-square term selection over labelled text corpora, built on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions (case folding, splitting, tokenizing);
* ``sources`` - readers and writers (NDJSON review lines, stopword lists,
  saved category counts, text files, Parquet tables);
* ``operators`` - DataFrame-to-DataFrame steps (filters, counts, scoring,
  selection, report, approximate counts, classifier);
* ``plans`` - whole jobs composed from the operators;
* ``streaming`` - the same counts kept current over arriving reviews.
"""

__version__ = "0.1.0"
