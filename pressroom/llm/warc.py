"""Derived WARC records: a metadata and a plain-text conversion record for each response.

Both are complete WARC/1.1 records.  They name the response they come from in WARC-Refers-To, repeat
where and when it was fetched, and carry digests of their own blocks.  Their ids follow from the
response's id, so a repeated or retried job writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm.markup import lines

DERIVED = (
    "array<struct<warc_type:string,record_id:string,refers_to:string,target_uri:string,date:string,"
    "content_type:string,block_digest:string,content_length:long,block:string,record:binary>>"
)
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def headers(head: bytes) -> dict[str, str]:
    """Named fields after the first line of ``head``, by lower-case name; continued lines are joined."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).splitlines()[1:]
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _split(data: bytes) -> tuple[bytes, bytes]:
    head, gap, rest = data.partition(b"\r\n\r\n")
    return (head, rest) if gap else data.partition(b"\n\n")[::2]


def _inflated(body: bytes, coding: str) -> bytes:
    """What a gzip or deflate stream yields up to its end, or to where it is cut off or damaged."""
    # Deflate should come in a zlib wrapper, which starts with 8 and a check sum, but often comes bare.
    wrapped = coding == "gzip" or (len(body) > 1 and body[0] & 15 == 8 and (body[0] << 8 | body[1]) % 31 == 0)
    out = []
    while body:
        stream = zlib.decompressobj(47 if wrapped else -15)
        try:
            for at in range(0, len(body), 65536):  # in steps, since a damaged one yields nothing
                out.append(stream.decompress(body[at : at + 65536]))
                if stream.eof:
                    break
        except zlib.error:
            break
        # Several gzip streams may follow one another.
        body = stream.unused_data + body[at + 65536 :] if stream.eof and coding == "gzip" else b""
    return b"".join(out)


def _body(http: dict[str, str], body: bytes) -> bytes:
    """The payload without its transfer and content codings; empty if one of them can't be undone."""
    if http.get("transfer-encoding", "").lower() == "chunked":
        out, rest = [], body
        while rest:
            size, _, rest = rest.partition(b"\r\n")
            try:
                n = int(size.partition(b";")[0], 16)
            except ValueError:
                return body
            if not n:
                break
            out.append(rest[:n])
            rest = rest[n + 2 :]
        body = b"".join(out)
    for coding in reversed(re.findall(r"[^\s,]+", http.get("content-encoding", "").lower())):
        coding = coding.removeprefix("x-")
        if coding in ("gzip", "deflate"):
            # Some archives store the plain body under the headers of the packed one.
            body = body if coding == "gzip" and body[:2] != b"\x1f\x8b" else _inflated(body, coding)
        elif coding != "identity":
            return b""
    return body


def _decoded(http: dict[str, str], body: bytes) -> str:
    named = _CHARSET.search(http.get("content-type", "").encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], content_type: str, text: str) -> dict:
    block, source_id = text.encode("utf-8", "replace"), source.get("warc-record-id", "")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}')}>",
        "WARC-Refers-To": source_id,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    values = [fields[k] for k in ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Date", "Content-Type", "WARC-Block-Digest")]
    names = ("warc_type", "record_id", "refers_to", "target_uri", "date", "content_type", "block_digest")
    return dict(zip(names, values)) | {"content_length": len(block), "block": text, "record": f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"}


def derive(record: bytes) -> list[dict]:
    """The metadata and the conversion record of a response record; nothing for other records.

    The metadata block lists the source's digests, length and HTTP status and headers as fields.
    The text is all visible text of a page, a line for each block, or the payload of other text types;
    binary payloads have an empty one, and so have those packed in other ways than gzip and deflate.  Of
    a packed payload that is cut off, the text up to there is kept.
    """
    head, content = _split(record)
    source = headers(head)
    if source.get("warc-type", "").lower() != "response" or not source.get("warc-record-id"):
        return []
    content = content[: int(source["content-length"])] if source.get("content-length", "").isdigit() else content
    http_head, payload = _split(content)
    http = headers(http_head)
    kind = http.get("content-type", "text/html").partition(";")[0].strip().lower()
    facts = {
        "source-block-digest": source.get("warc-block-digest") or digest(content),
        "source-payload-digest": source.get("warc-payload-digest") or digest(payload),
        "source-content-length": str(len(content)),
        "http-status": http_head.splitlines()[0].decode("utf-8", "replace") if http_head else "",
        **{f"http-{k}": v for k, v in http.items()},
    }
    text = _decoded(http, _body(http, payload)) if kind.startswith("text/") or "html" in kind or "xml" in kind or "json" in kind else ""
    if "html" in kind:
        text = "\n".join(lines(text))
    return [
        _record("metadata", source, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts.items())),
        _record("conversion", source, "text/plain", text),
    ]


def derivatives(records: DataFrame) -> DataFrame:
    """Metadata and conversion records for every response in ``records.record`` (binary WARC records).

    Returns the main header fields as columns, the block as text, and the whole ``record``, ready to
    be appended to a WARC file.  Null and broken records, other record types and responses
    without an id give none.  Repeated responses give repeated records with equal ids.
    """

    def run(values: pd.Series) -> pd.Series:
        return pd.Series([derive(bytes(v)) if v is not None else [] for v in values], dtype="object")

    return records.select(F.explode(F.pandas_udf(run, DERIVED)("record")).alias("r")).select("r.*")
