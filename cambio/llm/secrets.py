"""Secrets in texts, confirmed by their structure.

Plain patterns report assignments to secret names, access key ids and long hex
strings. Beyond them, candidates in base64 or hex are decoded and reported only
if they parse: as a key in nested tag-length-value encoding, as an SSH key, or
as a signed token whose header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from cambio.session import ship_library

KINDS = ["assign", "access", "hex", "key", "token"]

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Line breaks in keys can be escaped, as in JSON and in settings files; so can slashes.
_ESCAPE = r"\\++[nrt/]"
_BLOCK = re.compile(rf"-----BEGIN ([A-Z ]*)KEY-----((?:[A-Za-z0-9+/=\s]++|{_ESCAPE})++)-----END \1KEY-----")
_NEXT_LINE = re.compile(r"[\x20\t]*(?:\\+[nr]|[\r\n])(?:\\+[nrt]|\s)*([A-Za-z0-9+/]+={0,2})")
_ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P]|AAAA|b3BlbnNzaC)[A-Za-z0-9+/]{40,}={0,2}|(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
#: Parts of certificates and other signed statements, which are public.
_SIGNED = [0x30, 0x30, 3]
_SSH = b"openssh-key-v1\0"


def _value(data: bytes, at: int) -> tuple[int, int, int]:
    """Tag, start and end of the encoded value at ``at``; raises ValueError if its length doesn't fit."""
    if at + 2 > len(data):
        raise ValueError("cut short")
    size, start = data[at + 1], at + 2
    if size > 127:
        n = size & 127
        size, start = int.from_bytes(data[start:start + n], "big"), start + n
        if not 1 <= n <= 4:
            raise ValueError("no definite length")
    if start + size > len(data):
        raise ValueError("longer than its data")
    return data[at], start, start + size


def _strings_end(data: bytes, at: int, count: int) -> int:
    """Where ``count`` strings with their lengths before them end, or a place after the data if it is cut short."""
    for _ in range(count):
        if at + 4 > len(data):
            return at + 4
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at


def key_size(data: bytes) -> int:
    """Bytes that a key takes by the lengths at its start; more than there are if it is cut short, 0 if it is no key."""
    if data.startswith(_SSH):
        at = _strings_end(data, len(_SSH), 3)
        if at + 4 > len(data):
            return at + 4
        return _strings_end(data, at + 4, int.from_bytes(data[at:at + 4], "big") + 1)
    if data[:1] != b"\x30" or len(data) < 6:
        return 0
    n = data[1] & 127 if data[1] > 127 else 0
    return 2 + n + int.from_bytes(data[2:2 + n], "big") if 1 <= n <= 4 else 2 + data[1] if data[1] < 128 else 0


def is_key(data: bytes) -> bool:
    """True for an SSH key, or a sequence whose parts fill it exactly and which holds an integer or a key's bits."""
    if data.startswith(_SSH) or data[:4] == b"\0\0\0\x07" and data[4:8] == b"ssh-":
        return True
    try:
        tag, at, end = _value(data, 0)
        inner = []
        while at < end:
            part, _, at = _value(data, at)
            inner.append(part)
        return tag == 0x30 and end == len(data) and len(inner) > 1 and bool({2, 3, 4} & set(inner)) and inner != _SIGNED
    except ValueError:
        return False


def _decoded(text: str) -> bytes:
    try:
        if re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", text):
            return bytes.fromhex(text)
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if re.search("[-_]", text) else None)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    try:
        header = json.loads(_decoded(text.partition(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _key_end(text: str, first: re.Match) -> int:
    """Where the key that starts with the line ``first`` ends, there or on a later line; 0 if it is no key."""
    chars, end = first[0], first.end()
    while chars[0] != "3" and chars[-1] != "=":
        needed = -(-4 * key_size(_decoded(chars[:len(chars) // 4 * 4])) // 3)
        lines, have, at = [chars], len(chars), end
        while have < needed and (line := _NEXT_LINE.match(text, at)):
            lines.append(line[1])
            have, at = have + len(line[1]), line.end()
        if len(lines) == 1 or have < needed:
            break
        chars, end = "".join(lines), at
    if is_key(_decoded(chars)) and len(chars) > len(first[0]):
        return end
    return first.end() if is_key(_decoded(first[0])) else 0


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans as (start, place in KINDS, end), sorted."""
    out = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "-----BEGIN " in text:
        out += [(m.start(), 3, m.end()) for m in _BLOCK.finditer(text) if is_key(_decoded(re.sub(r"\\+[nrt]?|\s", "", m[2])))]
    blocks = [(a, b) for a, k, b in out if k == 3]
    for m in _ENCODED.finditer(text):
        if not any(a <= m.start() < b for a, b in blocks) and (end := _key_end(text, m)):
            out.append((m.start(), 3, end))
            blocks.append((m.start(), end))
    if "eyJ" in text:
        out += [(m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(out)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


_FOUND = pa.schema({"n_assign": pa.int64(), "n_access": pa.int64(), "n_hex": pa.int64(), "base_sha256": pa.string(),
                    "spans": pa.string()})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text).

    Returns doc_id; n_assign, n_access and n_hex; base_sha256, a digest of the
    spans of these three kinds; and spans, all of them as kind:start:end in code
    points. Null texts count as empty.
    """
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text.as_py() or "")
                base = [s for s in spans if s[1] < 3]
                rows.append({**{name: sum(s[1] == k for s in base) for k, name in enumerate(("n_assign", "n_access", "n_hex"))},
                             "base_sha256": sha256(listed(base).encode()).hexdigest(), "spans": listed(spans)})
            found = pa.RecordBatch.from_pylist(rows, _FOUND)
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *found.columns], ["doc_id", *_FOUND.names])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
