"""Web archives in ZIP packages: writing them, and reading records in place.

A package is a ZIP file whose members are stored, not compressed again:
``archive/data.warc.gz`` with each WARC record compressed on its own, and
``indexes/index.cdxj`` with the place of each record. A reader parses the ZIP
directory, fetches the index, and then reads ranges of the archive member.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import file_system, new_folder, stage

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RANGE_BYTES = 8 << 20
DIRECTORY_END, DIRECTORY_END_64 = b"PK\x05\x06", b"PK\x06\x06"
LOCATOR_64, FILE_ENTRY = b"PK\x06\x07", b"PK\x01\x02"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the page that holds the same payload, null for one that holds its own.

    ``pages`` has page_id, url and html; a null html is empty. Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest page_id
    holds the payload. Repeated rows with that id each hold it.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html")).withColumn(
        "digest", F.sha1("html"))
    groups = (pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1"))
    other = ~F.col("page_id").eqNullSafe(F.col("holder"))
    return pages.join(groups, "digest", "left").select(
        "page_id", "url", "html", F.when(other, F.col("holder")).alias("refers_to"))


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record: a response, or a revisit without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The parts of a WARC record; a revisit states its payload's size and digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = header_fields(head)
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    if kind == "revisit":
        size = int(header_fields(http)["content-length"])
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {"page_id": page_number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "record_type": kind, "refers_to": page_number(fields.get("warc-refers-to", "")),
            "payload_bytes": size, "payload_digest": digest,
            "payload": None if kind == "revisit" else payload}


def header_fields(head: bytes) -> dict[str, str]:
    """Header lines after the first, by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def page_number(record_id: str) -> int | None:
    """The page id in a record id such as ``<urn:page:7>``."""
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def index_line(page: int | None, url: str | None, date: str, offset: int, length: int) -> str:
    """A line of the index: host in reverse order and path, time, and where the record lies."""
    parts = urlsplit(url) if url and "[" not in url and "]" not in url else urlsplit("")
    key = ",".join(reversed(parts.netloc.lower().split("."))) + ")" + "".join(parts.path.split())
    stamp = "".join(c for c in date if c.isdigit())
    return f"{key} {stamp} " + json.dumps({
        "url": url, "page": page, "filename": "data.warc.gz", "offset": offset, "length": length}) + "\n"


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one package for each partition of ``pages`` and return the list of their paths.

    ``pages`` has page_id, url, html and refers_to. The list is a stored table:
    a package of a lost or repeated task that isn't in it doesn't count.
    """
    folder = new_folder(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name, lines, offset = f"{uuid.uuid4().hex}.wacz", [], 0
        with files.open_output_stream(f"{root}/{name}") as stream, zipfile.ZipFile(stream, "w") as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as member:
                while first is not None:
                    for page, url, html, refers_to in zip(*(first[c] for c in ("page_id", "url", "html", "refers_to"))):
                        page, url = page.as_py(), url.as_py()
                        data = gzip.compress(record(page, url, html.as_py().encode("utf-8", "replace"),
                                                    refers_to.as_py(), date), 6, mtime=0)
                        member.write(data)
                        lines.append(index_line(page, url, date, offset, len(data)))
                        offset += len(data)
                    first = next(batches, None)
            package.writestr(INDEX, "".join(sorted(lines)))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return stage(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string"))


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file begins, and its size.

    Reads the directory at the end of the file, in its 64-bit form if there is one,
    and each member's own header, whose length the directory doesn't tell.
    """
    size = file.size()
    start = max(0, size - 65_557)  # the longest comment, and the record before it
    tail = file.read_at(size - start, start)
    at = tail.rfind(DIRECTORY_END)
    if at < 0:
        raise ValueError("not a ZIP file")
    count, length, begin = struct.unpack_from("<HII", tail, at + 10)
    if at >= 20 and tail[at - 20:at - 16] == LOCATOR_64:
        end = file.read_at(56, struct.unpack_from("<Q", tail, at - 12)[0])
        if end[:4] != DIRECTORY_END_64:
            raise ValueError("the 64-bit directory isn't where the file says")
        count, length, begin = struct.unpack_from("<QQQ", end, 32)
    directory, at, found = file.read_at(length, begin), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != FILE_ENTRY:
            raise ValueError("broken ZIP directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full = struct.unpack_from("<II", directory, at + 20)
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", directory, at + 28)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        packed, offset = wide_fields(extra, full, packed, offset)
        if method == 0:
            own = struct.unpack("<HH", file.read_at(4, offset + 26))
            found[name] = (offset + 30 + sum(own), packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def wide_fields(extra: bytes, full: int, packed: int, offset: int) -> tuple[int, int]:
    """Packed size and offset, from the 64-bit extra field where the plain ones are full."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            full, packed, offset = (next(values) if v == 0xFFFFFFFF else v for v in (full, packed, offset))
        at += 4 + size
    return packed, offset


def archive_ranges(file) -> Iterator[tuple[int, list[int]]]:
    """Runs of neighbouring records: the first byte, and the length of each record."""
    members = zip_members(file)
    start, size = members[INDEX]
    base = members[ARCHIVE][0]
    places = sorted((p["offset"], p["length"]) for p in (
        json.loads(line.split(b" ", 2)[2]) for line in file.read_at(size, start).splitlines()))
    begin, end, lengths = 0, 0, []
    for offset, length in places:
        if lengths and (offset != end or offset + length - begin > RANGE_BYTES):
            yield base + begin, lengths
            lengths = []
        if not lengths:
            begin = offset
        lengths.append(length)
        end = offset + length
    if lengths:
        yield base + begin, lengths


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages in column ``path``, read by ranges without extraction.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest and
    payload, which is null for a revisit.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, name = file_system(path)
                with files.open_input_file(name) as file:
                    found = [{"path": path, "start": s, "lengths": n} for s, n in archive_ranges(file)]
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                    ("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))]))

    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(),
             "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(batch[c].to_pylist() for c in ("path", "start", "lengths"))):
                files, name = file_system(path)
                with files.open_input_file(name) as file:
                    data, at, found = file.read_at(sum(lengths), start), 0, []
                for length in lengths:
                    found.append(parse_record(gzip.decompress(data[at:at + length])))
                    at += length
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema(list(kinds.items())))

    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    ranges = stage(packages.repartition(max(1, packages.count()))
                   .mapInArrow(plan, "path string, start long, lengths array<long>"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(
        read, ", ".join(f"{n} {names[k]}" for n, k in kinds.items()))
