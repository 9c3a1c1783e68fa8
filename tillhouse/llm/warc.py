"""Read and write WARC web archives with Spark's text source, on any supported file system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    instr,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substr,
    substring_index,
    to_json,
    translate,
    unhex,
    url_decode,
    zeroifnull,
)

from tillhouse.llm.rows import text_or_empty
from tillhouse.session import materialize
from tillhouse.sources.files import Folder

RECORD_START, LINE_END = "WARC/1.", "\r\n"


def build_warc_records(pages: DataFrame, fetched_at: str) -> DataFrame:
    """Build one WARC resource ``record`` per row of ``page_id``, ``url`` and ``html``.

    ``fetched_at`` is a UTC timestamp such as ``2025-01-01T00:00:00Z``. The record id is derived
    from the page id and URL, so duplicate rows give duplicate records. Nulls become empty strings.
    """
    page_hash = md5(to_json(struct("page_id", "url")))
    uuid = regexp_replace(page_hash, "(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": concat(lit("<urn:uuid:"), uuid, lit(">")),
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": translate(text_or_empty("url"), LINE_END, ""),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(text_or_empty("html")).cast("string"),
    }
    header = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    lines = [lit(f"{RECORD_START}1"), *header, lit(""), text_or_empty("html")]
    return pages.select(concat_ws(LINE_END, *lines).alias("record"))


def write_warc(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition of ``records`` to a new ``folder``."""
    records.select("record").write.text(
        folder, compression=compression, lineSep=2 * LINE_END
    )


def read_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``file``, ``offset``, ``length``, ``record_id`` and SHA-256 ``digest``.

    Files may be plain or compressed; offsets count uncompressed bytes, and ``file`` is relative
    to ``folder``. Records are split on the ``WARC/1.`` marker rather than by Content-Length, so a
    corrupt record cannot hide the next, and a plain file can be read in parallel. Bytes before
    the first record, and the remainder of a payload that contains the marker, become separate
    rows without an id. An empty file produces no rows.
    """
    chunks = spark.read.text(folder, lineSep=RECORD_START, recursiveFileLookup=True)
    record = concat(lit(RECORD_START), "value").cast("binary")
    header = substring_index("value", 2 * LINE_END, 1)
    record_id = regexp_extract(header, r"(?im)^WARC-Record-ID: *(\S+)", 1)
    hashed = chunks.select(
        _relative_file_path(Folder(spark, folder)).alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        length(record).cast("long").alias("length"),
        record_id.alias("record_id"),
        unhex(sha2(record, 256)).alias("digest"),
    )
    # The chunk before a file's first record has no marker, so subtract the one prepended above.
    end = col("end") - len(RECORD_START)
    offset = greatest(end - col("length"), lit(0))
    return (
        _with_end_offsets(materialize(hashed, "warc-records"))
        .select(
            "file",
            offset.alias("offset"),
            (end - offset).alias("length"),
            nullif("record_id", lit("")).alias("record_id"),
            "digest",
        )
        .filter("length > 0")
    )


def _relative_file_path(folder: Folder) -> Column:
    path = col("_metadata.file_path")
    root = folder.uri_path().rstrip("/") + "/"
    encoded = substr(path, instr(path, root) + len(root))
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def _with_end_offsets(chunks: DataFrame) -> DataFrame:
    """Add ``end``: the running length within a file split plus the length of all prior splits."""
    prior = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = (
        chunks.groupBy("file", "split")
        .agg(F.sum("length").alias("length"))
        .select("file", "split", zeroifnull(F.sum("length").over(prior)).alias("base"))
    )
    running_length = F.sum("length").over(
        Window.partitionBy("file", "split").orderBy("number")
    )
    return chunks.join(splits, ["file", "split"]).withColumn(
        "end", col("base") + running_length
    )
