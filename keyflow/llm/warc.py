"""Web archives (WARC 1.1): writing pages, and reading records back whole.

The archives are written and read as Spark text files in which a row is one
record.  They therefore commit, retry and split like any other Spark files, on
any file system, and a task holds few records at a time.

Writer: pages with equal payloads are stored once; the others are ``revisit``
records that refer to the first.  Long payloads continue in ``continuation``
records, so no record exceeds a fixed size.  Bodies use chunked framing.

Reader: continuation records are grouped by the record they continue, ordered
by segment number and joined; the total length is verified, and the chunked
framing is removed.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.common import fresh, small_batches
from keyflow.session import new_run_dir

#: The line that starts a record, and what follows each record.
VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Longest block of one record, and the shortest payload worth a revisit record.
SEGMENT_BYTES = 1 << 20
SHORTEST_REVISIT = 100
CHUNK_BYTES = 1 << 16
RECORD = "struct<headers:map<string,string>,block:binary>"
PAYLOAD = "struct<payload:binary,complete:boolean>"
_MARK = VERSION.encode()


# -- writing ---------------------------------------------------------------


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``body`` in chunked transfer framing.

    A chunk also ends inside every version line that the body holds, so the
    line never appears whole in an archive except before a record."""
    cuts = {m.start() + 4 for m in re.finditer(re.escape(_MARK), body)} | set(range(size, len(body), size))
    out, start = [], 0
    for end in [*sorted(cuts), len(body)]:
        if end > start:
            out += [b"%x\r\n" % (end - start), body[start:end], b"\r\n"]
            start = end
    return b"".join([*out, b"0\r\n\r\n"])


def segment_ends(block: bytes, longest: int) -> list[int]:
    """Where the segments of a block end."""
    ends, start = [], 0
    while len(block) - start > longest:
        start += longest
        ends.append(start)
    return [*ends, len(block)]


def record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    """One record up to the end of its block.

    A space after each value keeps an address that ends like a version line
    from being taken for one; readers strip it."""
    lines = [f"{k}: {v} \r\n" for k, v in [*headers, ("Content-Length", len(block))]]
    return _MARK + "".join(lines).encode() + b"\r\n" + block


def page_records(
    page: str, url: str, date: str, body: bytes, digest: str, first: str | None, longest: int = SEGMENT_BYTES
) -> list[bytes]:
    """The records of one page; ``first`` is the page whose payload it repeats."""
    identity = f"<urn:page:{page}>"
    about = [
        ("WARC-Record-ID", identity),
        ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        block = status + b"Content-Length: %d\r\n\r\n" % len(body)
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        more = [("WARC-Type", "revisit"), ("WARC-Profile", profile), ("WARC-Refers-To", f"<urn:page:{first}>")]
        return [record(more + about, block)]
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(body)
    ends = segment_ends(block, longest)
    if len(ends) == 1:
        return [record([("WARC-Type", "response"), *about], block)]
    out = [record([("WARC-Type", "response"), *about, ("WARC-Segment-Number", 1)], block[: ends[0]])]
    for i, (start, end) in enumerate(zip(ends, ends[1:]), 2):
        headers = [
            ("WARC-Type", "continuation"),
            ("WARC-Record-ID", f"<urn:page:{page}:{i}>"),
            ("WARC-Segment-Origin-ID", identity),
            ("WARC-Segment-Number", i),
            ("WARC-Date", date),
        ]
        if end == len(block):
            headers.append(("WARC-Segment-Total-Length", len(block)))
        out.append(record(headers, block[start:end]))
    return out


def _records(longest: int) -> Column:
    @F.arrow_udf("array<binary>")
    def records(page: pa.Array, url: pa.Array, date: pa.Array, body: pa.Array, digest: pa.Array, first: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (page, url, date, body, digest, first)))
        return pa.array([page_records(p, u, d, b, h, f, longest) for p, u, d, b, h, f in rows], pa.list_(pa.binary()))

    return records.asNondeterministic()


def write_archives(
    pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", longest: int = SEGMENT_BYTES, compression: str = "gzip"
) -> None:
    """Write the ``html`` of ``pages`` (page_id, url, html) as archives in ``path``.

    Of pages with equal payloads of at least SHORTEST_REVISIT bytes, the one
    with the smallest id is stored and the others refer to it.  A null html is
    an empty payload.  Pages without an id store their own payload unless a
    page with an id holds it."""
    small_batches(pages)
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", body.alias("body")).withColumn("digest", F.sha2("body", 256))
    long_enough = rows.where(F.octet_length("body") >= SHORTEST_REVISIT)
    firsts = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left")
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    made = _records(longest)(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.coalesce("url", F.lit("")), F.lit(date), "body", "digest", first
    )
    # A binary column cast to a string keeps its bytes, and the text writer writes them as they are.
    text = rows.select(F.explode(made).alias("value")).select(F.col("value").cast("string"))
    text.write.option("lineSep", RECORD_END).option("compression", compression).text(path)


# -- reading ----------------------------------------------------------------


def parse_record(data: bytes) -> tuple[dict[str, str], bytes] | None:
    """Headers (names in lower case) and block of a record without its version
    line; None for what is no record."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found:
        return None
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    return (headers, rest[: int(length)]) if length.isdigit() else None


def parsed(values: pa.Array) -> pa.Array:
    rows = [parse_record(v) if v else None for v in values.to_pylist()]
    kind = pa.struct([("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
    return pa.array([r and {"headers": list(r[0].items()), "block": r[1]} for r in rows], kind)


def unchunked(data: bytes) -> tuple[bytes, bool]:
    """The body in chunked framing, and whether it ends with its last chunk."""
    out, at = [], 0
    while (end := data.find(b"\r\n", at)) >= 0:
        try:
            size = int(data[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size == 0:
            return b"".join(out), True
        at = end + 2
        out.append(data[at : at + size])
        if len(out[-1]) < size:
            break
        at += size + 2
    return b"".join(out), False


def http_payload(block: bytes) -> tuple[bytes, bool]:
    """The body of an HTTP response, and whether it is complete."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return b"", False
    if re.search(rb"\r\ntransfer-encoding:[^\r]*chunked", head, re.I):
        return unchunked(body)
    length = re.search(rb"\r\ncontent-length:\s*(\d+)", head, re.I)
    return body, length is None or len(body) == int(length[1])


def decoded(blocks: pa.Array) -> pa.Array:
    rows = [http_payload(b or b"") for b in blocks.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.bool_())], ["payload", "complete"]
    )


def read_records(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """Every record of the archives in ``path``: headers and block, as stored.

    ``version`` is the line that starts their records.  Archives of other
    writers may hold that line inside a block; such a block ends there, so it is
    shorter than its Content-Length, and its page is returned as incomplete."""
    small_batches(spark.range(0))
    text = spark.read.option("lineSep", version).text(path).where("value != ''")
    record = fresh("record")
    rows = text.select(F.arrow_udf(parsed, RECORD).asNondeterministic()(F.col("value").cast("binary")).alias(record))
    return rows.where(f"{record} is not null").select(f"{record}.*")


def whole_records(records: DataFrame) -> DataFrame:
    """Records with their continuations joined: headers, block and ``complete``.

    ``complete`` is false where a segment is missing or the joined length is
    not the one that the last segment states.  A record that an archive holds
    twice is returned twice."""
    number = F.col("headers")["warc-segment-number"].cast("int")
    rows = records.withColumn("number", number)
    single = rows.where("number is null").select("headers", "block", F.lit(True).alias("complete"))
    origin = F.coalesce(F.col("headers")["warc-segment-origin-id"], F.col("headers")["warc-record-id"])
    total = F.col("headers")["warc-segment-total-length"].cast("long")
    parts = rows.where("number is not null").groupBy(origin.alias("origin"), "number").agg(
        F.first("block").alias("block"), F.first("headers").alias("headers"), F.max(total).alias("total"), F.count("*").alias("copies")
    )
    whole = parts.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"),
        F.max("total").alias("total"),
        F.max("number").alias("last"),
        F.max(F.when(F.col("number") == 1, F.struct("copies", F.map_entries("headers").alias("headers")))).alias("first"),
    )
    block = F.expr("unhex(array_join(transform(parts, p -> hex(p.block)), ''))")
    joined = whole.where("first is not null").select(
        F.map_from_entries("first.headers").alias("headers"),
        block.alias("block"),
        (F.size("parts") == F.col("last")).alias("_all"),
        "total",
        F.explode(F.array_repeat(F.lit(1), F.col("first.copies").cast("int"))).alias("_copy"),
    )
    complete = F.col("_all") & F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False))
    return single.union(joined.select("headers", "block", complete.alias("complete")))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the archives in ``path``.

    record_id, url, record_type, refers_to, payload (null for revisits),
    payload_bytes, payload_digest and ``complete``.  The digest of a response is
    computed from its payload, which counts as complete only if it has the
    digest in its header."""
    rows = whole_records(read_records(spark, path))
    kind = F.col("headers")["warc-type"]
    rows = rows.where(kind.isin("response", "revisit")).withColumn("_http", F.arrow_udf(decoded, PAYLOAD).asNondeterministic()(F.col("block")))
    is_response = kind == "response"
    stated = F.regexp_replace(F.col("headers")["warc-payload-digest"], "^sha256:", "")
    digest = F.when(is_response, F.sha2("_http.payload", 256)).otherwise(stated)
    promised = F.regexp_extract(F.col("block").cast("string"), r"(?i)\r\ncontent-length:\s*(\d+)", 1)
    return rows.select(
        F.col("headers")["warc-record-id"].alias("record_id"),
        F.col("headers")["warc-target-uri"].alias("url"),
        kind.alias("record_type"),
        F.col("headers")["warc-refers-to"].alias("refers_to"),
        F.when(is_response, F.col("_http.payload")).alias("payload"),
        F.when(is_response, F.octet_length("_http.payload")).otherwise(promised.try_cast("int")).cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.when(is_response, F.col("complete") & F.col("_http.complete") & (digest == stated)).otherwise(True).alias("complete"),
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and describe what comes back."""
    path = new_run_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_pages(pages.sparkSession, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "complete",
    )
