"""Web archives (WARC 1.1): writing pages once per distinct payload, and reading records that are really there.

Archives are cut at every place that looks like the end of one record and the start of another. Each
place names its successor through the record's length, and only places that can be reached from the
start of their file count: a page whose text holds a piece of an archive does not start a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.llm.graph import save

VERSION = "WARC/1."
RECORD_END = "\r\n\r\n"
CUT = RECORD_END + VERSION
REVISIT_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*lines: str | Column) -> Column:
    """Header lines with their line ends; null lines are left out."""
    return F.concat_ws("\r\n", *(x if isinstance(x, Column) else F.lit(x) for x in lines), F.lit(""))


def write(pages: DataFrame, path: str) -> None:
    """Write ``(page_id, url, html)`` as archives of one record a page into the new folder ``path``.

    Of pages with equal payloads of at least 1,000 bytes the one with the largest id is stored as a
    response, and the others as revisits that refer to it. A null ``html`` is an empty payload and a
    null ``url`` becomes ``about:blank``; white space in a ``url`` is escaped. A page without id gets a
    random record name and is never referred to. Texts are stored whole, extra columns are ignored,
    and an empty table gives archives without records.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html)
    known = pages.select("page_id", "url", html.alias("html"), size.alias("size"), F.sha2(html, 256).alias("content"))
    last = save(known.where(F.col("size") >= REVISIT_BYTES).groupBy("content")
            .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("stored_id")), name("stored_id"))
    http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                           F.concat(F.lit("Content-Length: "), F.col("size").cast("string"))), F.lit("\r\n"))
    body = F.when(refers_to.isNull(), F.col("html")).otherwise("")
    head = _lines(
        VERSION + "1",
        F.when(refers_to.isNull(), "WARC-Type: response").otherwise("WARC-Type: revisit"),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(name("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("html")),
        F.concat(F.lit("WARC-Refers-To: "), refers_to),
        F.when(refers_to.isNotNull(), "WARC-Profile: " + SAME_PAYLOAD),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string")))
    records = known.join(last, "content", "left").select(F.concat(head, F.lit("\r\n"), http, body))
    records.write.option("lineSep", RECORD_END).text(path)


def _field(name: str, head: Column) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(found != "", found)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place at which a record may start, with the text up to the next such place."""
    raw = spark.read.option("lineSep", CUT).text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"))
    head = F.substring_index("value", RECORD_END, 1)
    return save(raw.withColumns({
        "head_bytes": F.octet_length(head) + len(RECORD_END),
        "content_bytes": _field("Content-Length", head).cast("long"),
        "bytes": F.octet_length("value").cast("long")}), "zstd")


def _reachable(links: DataFrame) -> DataFrame:
    """The places ``(file, start)`` that a chain of successors reaches from the start of the file.

    Each round doubles the length of the jumps, so a file of n records takes log2(n) rounds.
    """
    reached = links.where("start = 0").select("file", "start")
    jumps = links.select("file", "start", "next")
    parts = [save(reached)]
    while True:
        behind = save(_union(parts).join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
                      .join(links.select("file", "start"), ["file", "start"], "left_semi"))
        if behind.isEmpty():
            return _union(parts)
        parts.append(behind)
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        jumps = save(jumps.join(further, ["file", "next"]).select("file", "start", F.col("further").alias("next")))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def read(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed archives below ``path``, one row each.

    ``record_id``, ``record_type``, ``url``, ``refers_to`` and ``payload_digest`` are header fields, null
    where missing. ``payload`` is the HTTP body, or the whole block of records that hold no HTTP message,
    and ``payload_bytes`` its full length, also where a revisit leaves it out. A file without records
    gives no rows. An archive whose chain of records breaks off before its end raises an error.
    """
    pieces = _candidates(spark, path)
    order = Window.partitionBy("file").orderBy("block", "row")
    before = F.coalesce(F.sum(F.col("bytes") + len(CUT)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # All but a file's first piece have lost the mark of their record to the cut.
    lost = F.when(F.col("before") > 0, len(VERSION)).otherwise(0)
    links = save(pieces.select("file", "file_path", "file_size", "block", "row", "head_bytes", "content_bytes", before.alias("before"))
                 .where("file_size > 0").withColumn("start", F.col("before") - lost)
                 .withColumn("next", F.col("before") + F.col("head_bytes") + F.col("content_bytes") + len(RECORD_END)))
    reached = save(_reachable(links).withColumn("is_record", F.lit(True)))
    places = links.join(reached, ["file", "start"], "left")
    record = F.last(F.when(F.col("is_record"), F.col("start")), ignorenulls=True).over(order)
    records = save(places.select("file", "file_path", "file_size", "block", "row", "start", "next", "is_record", record.alias("record")))
    ends = records.where("is_record").groupBy("file", "file_path", "file_size").agg(F.max_by("next", "start").alias("end"), F.max("start").alias("start"))
    broken = ends.where("end IS NULL OR end <> file_size").select("file_path", "start").first()
    if broken:
        raise ValueError(f"{broken.file_path}: the record at byte {broken.start} does not end where another starts")
    # Only the few records that a cut has parted are looked up and joined again; the others stay where they are.
    parted = records.groupBy("file", "record").agg(F.count("*").alias("pieces")).where("pieces > 1")
    parted = save(records.join(parted, ["file", "record"]).select("file", "block", "row", "start", "record"))
    place = ["file", "block", "row"]
    whole = pieces.where("file_size > 0").join(parted, place, "left_anti").select("value")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))), lambda p: p["value"])
    joined = pieces.join(parted, place).groupBy("file", "record").agg(F.array_join(parts, CUT).alias("value")).select("value")
    return _parsed(whole.unionByName(joined))


def _parsed(records: DataFrame) -> DataFrame:
    head = F.substring_index("value", RECORD_END, 1)
    cut = records.select(head.alias("head"), F.col("value").cast("binary").alias("bytes"))
    block = F.substring("bytes", F.octet_length("head") + len(RECORD_END) + 1, _field("Content-Length", F.col("head")).cast("int"))
    cut = cut.select("head", block.alias("block"))
    http = F.when(F.lower(_field("Content-Type", F.col("head"))).startswith("application/http"), F.substring_index(F.col("block").cast("string"), RECORD_END, 1))
    cut = cut.withColumn("http", http)
    payload = F.when(F.col("http").isNull(), F.col("block")).otherwise(F.substring("block", F.octet_length("http") + len(RECORD_END) + 1, 2**31 - 1))
    stated = _field("Content-Length", F.col("http")).cast("long")
    head = F.col("head")
    kind = _field("WARC-Type", head)
    return cut.select(
        _field("WARC-Record-ID", head).alias("record_id"), kind.alias("record_type"), _field("WARC-Target-URI", head).alias("url"),
        _field("WARC-Refers-To", head).alias("refers_to"), _field("WARC-Payload-Digest", head).alias("payload_digest"),
        F.when(kind == "revisit", stated).otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"), payload.alias("payload"))


def page_id(record_id: str) -> Column:
    """The page that a record name given by ``write`` stands for; null for other names."""
    return F.try_to_number(F.nullif(F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1), F.lit("")), F.lit("S9999999999999999999")).cast("long")
