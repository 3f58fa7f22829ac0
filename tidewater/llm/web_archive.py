"""A content-addressed store of WARC records.

Payload bytes are stored once, under their SHA-256 digest. The exact head of
every record (WARC fields and HTTP head) is stored apart, with the digest of its
payload. Joining both gives back the original records byte by byte.

Of records with equal payloads, the one with the smallest key is a response and
the others are revisits of it. A null payload is an empty one. A null key comes
after all others and has an empty record name; rows equal in key and payload are
records of the same type. A null address gives a record without a target.
Other columns are ignored. No rows give an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAYLOADS, HEADS = "payloads", "heads"
END_OF_RECORD = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of binary data: 40 bits at a time, in digits of 5 bits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, first, 10), 16, 32), 8, "0") for first in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_name(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def record_head(date: str) -> Column:
    """WARC fields, empty line and HTTP head of a record with the columns that write_archive makes."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END_OF_RECORD))
    revisit = F.col("first_key").isNotNull() & ~F.col("key").eqNullSafe(F.col("first_key"))
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    # Line breaks and blanks can't stand in an address field.
    target = F.regexp_replace("url", r"\s", "%20")
    fields = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), record_name(F.col("key"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_name(F.col("first_key")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string")),
    )
    return F.concat(fields, F.lit(END_OF_RECORD), http)


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row to `folder`; date is the crawl time that all records get."""
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), data.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    described = rows.select("key", "url", "digest", F.length("payload").cast("long").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    firsts = described.groupBy("digest").agg(F.min("key").alias("first_key"))
    described.join(firsts, "digest").select("digest", record_head(date).alias("head")).write.option("compression", "zstd").parquet(f"{folder}/{HEADS}")

    # Only the row with a payload's first key brings its bytes; equal rows fall together.
    # The join and the removal of repeats have the same keys, so payloads are shuffled once.
    place = lambda key: F.coalesce(key, F.lit((1 << 63) - 1)).alias("place")
    once = rows.select("digest", place(F.col("key")), "payload").join(firsts.select("digest", place(F.col("first_key"))), ["digest", "place"])
    once = once.dropDuplicates(["digest", "place"]).select("digest", "payload")
    once.write.option("compression", "zstd").parquet(f"{folder}/{PAYLOADS}")


def read_heads(spark: SparkSession, folder: str) -> DataFrame:
    """digest and head of every record, with the fields that its head states."""
    heads = spark.read.schema("digest string, head string").parquet(f"{folder}/{HEADS}")
    number = lambda name: F.expr(rf"try_cast(regexp_extract(head, '{name}: <urn:page:(-?[0-9]*)>', 1) AS BIGINT)")
    return heads.select("digest", "head", F.regexp_extract("head", r"WARC-Type: (\w+)", 1).alias("record_type"),
                        number("WARC-Record-ID").alias("page_id"), number("WARC-Refers-To").alias("refers_to"))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """digest and payload, each checked against its digest."""
    stored = spark.read.schema("digest string, payload binary").parquet(f"{folder}/{PAYLOADS}")
    right = F.sha2("payload", 256) == F.col("digest")
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    return stored.select("digest", F.when(right, F.col("payload")).otherwise(wrong).alias("payload"))


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, record_type and record: the exact bytes of every record, ready to be written to WARC files."""
    heads = read_heads(spark, folder)
    end = F.lit(END_OF_RECORD.encode())
    revisits = heads.where("record_type = 'revisit'").select("page_id", "record_type", F.concat(F.col("head").cast("binary"), end).alias("record"))
    responses = heads.where("record_type = 'response'").join(read_payloads(spark, folder), "digest")
    return responses.select("page_id", "record_type", F.concat(F.col("head").cast("binary"), F.col("payload"), end).alias("record")).unionByName(revisits)


def describe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: page_id, payload_bytes and payload_digest of its full payload, record_type, refers_to."""
    payloads = read_payloads(spark, folder).select("digest", F.length("payload").cast("long").alias("payload_bytes"),
                                                   base32_sha1(F.col("payload")).alias("payload_digest"))
    return read_heads(spark, folder).join(payloads, "digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
