"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of each
text without ASCII white space. A new load is reduced to one row per digest,
anti-joined to the index by sort-merge (the index side needs no shuffle), and
what is new is appended. Only digests travel between executors, and the
per-digest reduction combines copies before the shuffle, so a text with
millions of copies costs one row per task.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import free_name, read_corpus, text_or_empty, written
from demandcast.session import new_run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
BUCKETS = 16

EXACT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM t
WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


class DigestIndex:
    """Digests of every text seen so far, kept as one bucketed and sorted table.

    ``folder`` holds the index files, so a later session opens the same index
    by naming the folder again with the same number of buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint", buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        self.table = "text_digests_" + md5(self.folder.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, load_id STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{self.folder}'"
        )

    def add(self, rows: DataFrame, work: str, load: str | None = None) -> DataFrame:
        """Judge a load and append its new texts to the index.

        ``rows`` has ``row_id`` (unique), ``doc_id``, ``n_chars`` and
        ``digest``. Of equal texts new to the index the longest original
        stays, then the smallest doc_id (nulls last), then the first row.
        Texts the index already holds are all dropped in favour of its entry.
        Returns every row with ``keep_id``, ``group_size`` (rows of this load
        with that text) and ``kept``. ``work`` is an unused folder name.

        A load that may be repeated after a failure needs a name of its own,
        ``load``: texts that the index has from an earlier try of it are still
        new, so the repeated load keeps the same documents.
        """
        load_id = load or work.rpartition("/")[2]
        best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))
        groups = written(
            rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")),
            f"{work}/groups",
        )
        known = self.spark.table(self.table)
        fresh = groups.join(known.hint("merge"), "digest", "left_anti")
        (
            fresh.select("digest", F.col("best.doc_id").alias("keep_id"), F.lit(load_id).alias("load_id"))
            .write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
            .option("path", self.folder).mode("append").saveAsTable(self.table)
        )
        judged = written(
            groups.join(self.spark.table(self.table).hint("merge"), "digest").select(
                "digest", "keep_id", "group_size",
                F.when(F.col("load_id") == load_id, F.col("best.row_id")).alias("keep_row"),
            ),
            f"{work}/judged",
        )
        return rows.join(judged, "digest").withColumn(
            "kept", F.coalesce(F.col("row_id") == F.col("keep_row"), F.lit(False))
        ).drop("keep_row")


def digest_columns(text) -> dict:
    """Code points of a text, and the digest of what is left without ASCII white space."""
    return {
        "n_chars": F.length(text),
        "digest": F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)),
    }


def find_exact_copies(docs: DataFrame, index: DigestIndex | None = None, load: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    A null text counts as empty, so null, empty and all-white-space texts are
    copies of one another. Repeated rows are copies too: exactly one row of a
    group has ``kept``. An empty table gives an empty result. ``load`` names a load
    that may be repeated, see ``DigestIndex.add``.
    """
    spark = docs.sparkSession
    work = new_run_folder(spark, "exact-dedup")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    index = index or DigestIndex(spark, f"{work}-index", id_type)
    rows = written(
        docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", *_named(digest_columns(text_or_empty()))),
        f"{work}/rows",
    )
    return index.add(rows, work, load).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, index: DigestIndex | None = None, load: str | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    spark = docs.sparkSession
    work = new_run_folder(spark, "exact-dedup")
    index = index or DigestIndex(spark, f"{work}-index", docs.schema["doc_id"].dataType.simpleString())
    row = free_name(docs, "row_id")
    staged = written(docs.withColumn(row, F.monotonically_increasing_id()), f"{work}/staged")
    rows = written(
        staged.select(F.col(row).alias("row_id"), "doc_id", *_named(digest_columns(text_or_empty()))), f"{work}/rows"
    )
    stays = index.add(rows, work, load).where("kept").select(F.col("row_id").alias(row))
    return staged.join(stays, row, "left_semi").select(docs.columns)


def _named(columns: dict) -> list:
    return [c.alias(name) for name, c in columns.items()]


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group equal texts of the whole corpus and say which row of each group stays."""
    return find_exact_copies(read_corpus(spark, tables_dir))
