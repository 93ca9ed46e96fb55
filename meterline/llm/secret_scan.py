"""Find secrets in text and cut them out.

Patterns alone find assignments such as ``token = "..."``, access-key ids and
long hexadecimal strings.  Everything else that merely looks like base64 or
hexadecimal is decoded first and reported only if its structure confirms it: a
private key whose nested lengths all fit (DER, OpenSSH), encrypted or not, or a signed
token whose header names an algorithm.

Odd rows: a null or empty text has no spans and stays as it is.  Repeated rows
are scanned alike, and other columns are not touched.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In this order when two spans start at the same place.
KINDS = ["assign", "access", "hex", "signed_token", "private_key"]
SPAN = "array<struct<kind:string,start:long,end:long>>"
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_LONG = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]{8,}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_ANY_HEX = re.compile(r"(?:[0-9a-f]{64,}|[0-9A-F]{64,})")
#: Line breaks may be written out, as in JSON and source strings, also escaped more than once.
_BREAK = re.compile(r"\\+[nr]")
#: An encrypted key may say so in lines before it; then the rest is cipher text.
_ARMOUR = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:(?:\s|\\+[nr])*(?:Proc-Type|DEK-Info):[ A-Za-z0-9,-]+)*+)"
                     r"((?:[A-Za-z0-9+/=\s]|\\+[nr/])*+)-----END [A-Z ]*PRIVATE KEY-----")


def _decode64(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The DER elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width]), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def _is_der_key(data: bytes) -> bool:
    """A version number, then the parts of an RSA, an elliptic-curve or a wrapped key."""
    outer = _elements(data) if data[:1] == b"\x30" else None
    parts = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if parts and [tag for tag, _ in parts] == [0x30, 4]:  # how it is encrypted, and the encrypted key
        how = _elements(parts[0][1])
        return bool(how) and how[0][0] == 6 and len(parts[1][1]) >= 16
    if not parts or len(parts) < 2 or parts[0][0] != 2 or len(parts[0][1]) != 1:
        return False
    tags = [tag for tag, _ in parts]
    if len(parts) >= 9 and set(tags[:9]) == {2}:
        return True
    if tags[1] == 4:
        return len(parts[1][1]) >= 16
    inner = _elements(parts[1][1]) if tags[1] == 0x30 else None
    return bool(inner) and inner[0][0] == 6 and len(tags) > 2 and tags[2] == 4


def _is_openssh_key(data: bytes) -> bool:
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at, count = len(magic), 0
    for part in range(6):  # cipher, derivation, its options, number of keys, public, private
        if at + 4 > len(data):
            return False
        size, at = int.from_bytes(data[at:at + 4]), at + 4
        if part == 3:
            count = size
        elif at + size > len(data):
            return False
        else:
            at += size
    return count >= 1 and (count > 1 or at == len(data))


def _is_key(data: bytes) -> bool:
    return _is_der_key(data) or _is_openssh_key(data)


def _is_signed_token(text: str) -> bool:
    header, payload, signature = text.split(".")
    try:
        head, body = json.loads(_decode64(header)), json.loads(_decode64(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict) and bool(_decode64(signature))


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in characters, by start and kind."""
    if not text:
        return []
    found = set()
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found.update(("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12)
    for run in _LONG.finditer(text):  # each of these kinds lies within one such run
        a, b = run.span()
        found.update(("access", *m.span()) for m in _ACCESS.finditer(text, a, b))
        found.update(("hex", *m.span()) for m in _HEX.finditer(text, a, b))
        if b - a >= 22 and "." in run[0]:
            found.update(("signed_token", *m.span()) for m in _TOKEN.finditer(text, a, b) if _is_signed_token(m[0]))
        if b - a >= 40:
            found.update(("private_key", *m.span()) for m in _BASE64.finditer(text, a, b) if _is_key(_decode64(m[0])))
            found.update(("private_key", *m.span()) for m in _ANY_HEX.finditer(text, a, b)
                         if _is_key(bytes.fromhex(m[0][:len(m[0]) // 2 * 2])))
    if "-----BEGIN " in text:
        for m in _ARMOUR.finditer(text):
            data = _decode64(_BREAK.sub("", m[2]).replace("\\", ""))
            if _is_key(data) or ("ENCRYPTED" in m[1] and len(data) >= 64 and len(data) % 8 == 0):
                found.add(("private_key", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def cut_out(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each secret, or overlapping run of them, replaced by ``mark``."""
    parts, at = [], 0
    end = None
    for _, a, b in find_spans(text):
        if end is None or a >= end:
            if end is not None:
                at = end
            parts += [text[at:a], mark]
            end = b
        else:
            end = max(end, b)
    return text if end is None else "".join([*parts, text[end:]])


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of (kind, start, end)."""
    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)])
    return spans(F.coalesce(text, F.lit("")))


def without_secrets(text: Column, mark: str = "[secret]") -> Column:
    """A text column with its secrets cut out."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: cut_out(t, mark))
    return redacted(text)
