"""Content and audience analytics on Spark.

The library turns film ratings, a document corpus, raw web access logs and
labelled browsing histories into reports, recommendations and audience
predictions.  Every job is a plain function from DataFrames (or a folder of
tables) to a DataFrame, so Catalyst plans the whole pipeline; entry points in
:mod:`cohortlens.plans` add file arguments and writers around them.

Sub-packages:

* :mod:`cohortlens.sources`   readers and writers for the project's formats
* :mod:`cohortlens.functions` column expressions (text, URLs, hashing, time)
* :mod:`cohortlens.operators` relational building blocks (histograms, TF-IDF,
  cosine top-k, relevance, validation, upserts)
* :mod:`cohortlens.plans`     end-to-end jobs, one function per report
* :mod:`cohortlens.streaming` the same logic over Structured Streaming
"""

__version__ = "0.1.0"
