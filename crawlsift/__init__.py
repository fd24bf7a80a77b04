"""crawlsift: curate web-crawl text into a clean, deduplicated, tokenized corpus on Apache Spark.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame`` functions:

* ``crawlsift.functions`` — scalar text transforms (cleaning, normalization, hashing, hosts).
* ``crawlsift.sources`` — readers for crawl archives, framed stage files and configuration lists,
  and writers for framed text, token JSON lines and metrics.
* ``crawlsift.operators`` — page selection, line gates, section cutoff, near-duplicate removal,
  language and toxicity scoring, subword tokenization and HTML main-content extraction.
* ``crawlsift.plans`` — the curation stages and reports, each a function of a Spark session and a
  folder of input tables.
* ``crawlsift.streaming`` — continuous and incremental versions of ingest and deduplication.
"""

import sys

__all__ = ["functions", "sources", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers run them without the package
    being installed on the executors (on a cluster, shipping it with ``--py-files`` also works)."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
