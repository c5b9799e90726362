"""A plain-Python statement of the snapshot-log rules, used as a brute-force check."""

from __future__ import annotations

import json
import re
from urllib.parse import unquote_plus

_ESC = r"""\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|[nt\\'"])"""
_ITEM = rf"""'(?:[^'\\]|{_ESC})*'|"(?:[^"\\]|{_ESC})*\""""
_STR_LIST = re.compile(rf"\s*\[\s*(?:(?:{_ITEM})(?:\s*,\s*(?:{_ITEM}))*\s*,?)?\s*\]\s*", re.S)
_INT_LIST = re.compile(r"\s*\[\s*(?:-?(?:0|[1-9]\d*)(?:\s*,\s*-?(?:0|[1-9]\d*))*\s*,?)?\s*\]\s*")
_SIMPLE = {"n": "\n", "t": "\t", "\\": "\\", "'": "'", '"': '"'}


def _unescape(s):
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if c != "\\":
            out.append(c)
            i += 1
        elif s[i + 1] == "x":
            out.append(chr(int(s[i + 2:i + 4], 16)))
            i += 4
        elif s[i + 1] == "u":
            out.append(chr(int(s[i + 2:i + 6], 16)))
            i += 6
        else:
            out.append(_SIMPLE[s[i + 1]])
            i += 2
    joined = "".join(out)
    return joined.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def string_list(text):
    if text is None or not _STR_LIST.fullmatch(text):
        return None
    return [_unescape(m[1:-1]) for m in re.findall(_ITEM, text, re.S)]


def int_list(text):
    if text is None or not _INT_LIST.fullmatch(text):
        return None
    vals = [int(x) for x in re.findall(r"-?\d+", text)]
    return vals if all(-2**63 <= v < 2**63 for v in vals) else None


def fields(body):
    out = {}
    for f in body.split("&"):
        name, eq, value = f.partition("=")
        try:
            name = unquote_plus(name, errors="strict")
        except UnicodeDecodeError:
            continue
        if name in out:
            continue
        try:
            out[name] = unquote_plus(value, errors="strict") if _valid_pct(value) else None
        except UnicodeDecodeError:
            out[name] = None
    return out


def _valid_pct(v):
    return re.fullmatch(r"(?:[^%]|%[0-9a-fA-F]{2})*", v) is not None


def decode(kind, body):
    """(labels, counts, status)."""
    if kind == "reset":
        return None, None, "ok"
    if body is None or body == "":
        return None, None, "missing_field"
    f = fields(body)
    labels = string_list(f.get("label")) if "label" in f else None
    counts = int_list(f.get("data")) if "data" in f else None
    if "label" not in f or "data" not in f:
        return labels, counts, "missing_field"
    if labels is None or counts is None:
        return labels, counts, "bad_list"
    if len(labels) != len(counts):
        return labels, counts, "length_mismatch"
    return labels, counts, "ok"


def document(labels, counts):
    return json.dumps({"sLabel": labels, "sData": counts})
