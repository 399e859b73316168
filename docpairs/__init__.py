"""docpairs: find similar documents in large text collections with Spark.

The library is a set of composable ``DataFrame -> DataFrame`` functions:

* ``sources``   read the versioned document feed, queries and judgments; write
                pair files and parameter-keyed stage stores.
* ``functions`` column expressions for words, tokens and terms.
* ``operators`` corpus filters and samples, text cleaning, TF-IDF, exact
                similarity joins (tiled and prefix-filtered), neighbours,
                retrieval and estimates.
* ``plans``     end-to-end jobs: the flagship similarity job, sample sweeps
                and run reports.
* ``streaming`` Structured Streaming jobs over the feed and the run log.
"""

__version__ = "0.1.0"
