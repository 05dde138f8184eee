"""Web captures in WARC archives, and one ordered index over all of them.

Each task writes the captures of its partition to an archive and sorts its
own index entries: a run. Ranges of the index key (URL key, time, page) are
then merged from all runs by a loser tree, one task for each range, so the
whole index is in order and each URL's captures are its history.

Of captures with the same payload the one with the largest page_id is stored
as a response; the others are revisits that refer to it. A null page payload
is empty. Rows that share the largest page_id are all responses. A null URL
has the empty key.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INDEX = "url_key string, captured_at string, page_id long, archive string, position long, size long"
_KIND = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()),
                   ("archive", pa.string()), ("position", pa.int64()), ("size", pa.int64())])


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI (``file:``, ``hdfs:``, ``s3:``, ...)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder) if ":" in folder else f"file://{folder}")


def url_key(url: str | None) -> str:
    """Host labels in reverse order, then path and query, all in lower case."""
    parts = urlsplit(url or "") if (url or "").count("[") == (url or "").count("]") == 0 else None
    if not parts or not parts.netloc:
        return (url or "").lower()
    host = parts.netloc.rpartition("@")[2].partition(":")[0].lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, captured_at: str, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` is set."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}", f"WARC-Date: {captured_at}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"X-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, by lower-case name, and payload of a record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    return fields, rest[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) to archives below ``folder``; returns the index of all runs.

    A task that runs again writes a new archive; the index names only those
    of the tasks that counted. So keep the result (``checkpoint``) before use.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload).alias("digest"))
    repeated = digests.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest")).join(repeated, "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = open_folder(folder)
        place.create_dir(root, recursive=True)
        name, run, position = f"{uuid.uuid4().hex}.warc.gz", [], 0
        with place.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    member = record(page_id, url, captured_at, html.encode(), refers_to)
                    out.write(member)
                    run.append((url_key(url), captured_at, page_id, name, position, len(member)))
                    position += len(member)
        run.sort(key=_order)
        yield _index_batch(run)

    return marked.select("page_id", "url", "html", refers.alias("refers_to")).mapInArrow(write, _INDEX)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_KIND)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _KIND, strict=True)], schema=_KIND)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each inner node keeps the loser of its match.

    After the overall winner leaves, only the matches on the path from its run
    to the top are played again.
    """
    k = len(runs)
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    keys = [None if head is None else _order(head) for head in heads]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or keys[a] is not None and (keys[a], a) < (keys[b], b)

    losers, winners = [0] * k, [0] * k + [*range(k)]
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        keys[best] = None if heads[best] is None else _order(heads[best])
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def merge_index(index: DataFrame, ranges: int) -> DataFrame:
    """The whole index in the order of URL key, time and page, in ``ranges`` partitions."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(row[3], []).append(row)
        for run in runs.values():
            run.sort(key=_order)  # a run comes in order, unless its blocks were fetched out of turn
        some = []
        for row in merge_runs([*runs.values()]):
            some.append(row)
            if len(some) == 10_000:
                yield _index_batch(some)
                some = []
        yield _index_batch(some)

    return index.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merge, _INDEX)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that an index names: page_id, payload_bytes, payload_digest, record_type, refers_to, html.

    A response whose payload doesn't have the digest in its header raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = open_folder(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for file, position, size in zip(*(batch[c].to_pylist() for c in ("archive", "position", "size")), strict=True):
                if file != name:
                    name, archive = file, place.open_input_file(f"{root}/{file}")
                fields, payload = parse_record(archive.read_at(size, position))
                digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                if kind == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"damaged record at {position} of {file}")
                number = [int(n) if (n := fields.get(f, "").removeprefix("<urn:page:").rstrip(">")) else None for f in ("warc-record-id", "warc-refers-to")]
                rows.append((number[0], int(fields["x-payload-length"]), digest, kind, number[1], payload.decode() if kind == "response" else None))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"])

    return index.repartition("archive").sortWithinPartitions("archive", "position").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
