"""Reading input tables and configuration lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions.text import strip_ws

# Names of the configuration lists a curation run uses.
PAGE_LISTS = ("url_includes", "url_excludes", "required_page_keywords", "exclude_page_keywords")


# Tables that grow with the crawl and feed CPU-heavy per-row work (decoding, cleaning, hashing,
# model scoring). The fixed configuration tables are never spread.
GROWING_TABLES = frozenset({"wet_records", "stage_lines", "html_pages", "labeled_lines"})


def spread_narrow(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    A table written as one large row group is read by one task, which then does all the per-row
    work alone. Only such narrow scans are redistributed (round-robin, one shuffle of the scanned
    columns); a scan with enough splits, as at full scale, is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; growing tables read in too few splits are spread."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_narrow(df) if name in GROWING_TABLES else df


def table_files(table: DataFrame) -> list[tuple[str, int, int]]:
    """Name, size and modification time of every file that a table is read from."""
    sc = table.sparkSession.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    files = []
    for name in sorted(table.inputFiles()):
        path = sc._jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        files.append((name, status.getLen(), status.getModificationTime()))
    return files


def keyword_entries(keyword_lists: DataFrame, list_name: str) -> DataFrame:
    """Entries of one configuration list, trimmed and lower-cased; null and empty entries dropped."""
    kw = F.lower(strip_ws("keyword"))
    return (
        keyword_lists.where(F.col("list_name") == list_name)
        .select(kw.alias("keyword"), F.col("weight"))
        .where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    )


def keyword_list(keyword_lists: DataFrame, list_name: str) -> list[str]:
    """A configuration list as a sorted list of distinct normalized entries.

    Lists are configuration that people write, so they are brought to the driver and compiled into the
    plan as literals.
    """
    rows = keyword_entries(keyword_lists, list_name).select("keyword").distinct().collect()
    return sorted(r.keyword for r in rows)


def weighted_list(keyword_lists: DataFrame, list_name: str) -> dict[str, float]:
    """A weighted configuration list (such as a lexicon) as ``{entry: largest weight}``."""
    rows = (
        keyword_entries(keyword_lists, list_name)
        .groupBy("keyword")
        .agg(F.max("weight").alias("weight"))
        .collect()
    )
    return {r.keyword: (r.weight if r.weight is not None else 1.0) for r in rows}


class PageSelection:
    """The four keyword lists of page selection, loaded once per run."""

    def __init__(self, url_includes, url_excludes, required, excluded):
        self.url_includes = list(url_includes)
        self.url_excludes = list(url_excludes)
        self.required = list(required)
        self.excluded = list(excluded)

    @classmethod
    def from_table(cls, keyword_lists: DataFrame) -> "PageSelection":
        return cls(*(keyword_list(keyword_lists, name) for name in PAGE_LISTS))
