"""scopelens: Spark jobs that turn crawled company-report directories into
labelled excerpt datasets and evaluated disclosure classifiers.

Layers:

* ``functions`` - Column -> Column expressions (link rules, text decoding,
  metadata parsing, excerpting, keyword flags, the labelling rule).
* ``sources`` - readers and writers for the stored tables and files.
* ``operators`` - DataFrame -> DataFrame jobs (crawl walks, download
  bookkeeping, document assembly, sampling, features, models, metrics).
* ``plans`` - named jobs over a folder of stored tables.
* ``streaming`` - the same jobs kept up to date with Structured Streaming.
"""

__version__ = "0.1.0"
