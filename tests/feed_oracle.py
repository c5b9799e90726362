"""A plain-Python statement of the feed rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import re

CREATED = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                     r"\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$", re.ASCII)


def _no_constants(name):
    raise ValueError(name)


def classify(line: bytes):
    """(outcome, parsed value or None)."""
    try:
        s = line.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    if len(line) == 0:
        return "blank", None
    try:
        v = json.loads(s, parse_constant=_no_constants)
    except ValueError:
        return "bad_json", None
    if not isinstance(v, dict):
        return "not_object", None
    if "text" not in v:
        return "no_text", None
    if not isinstance(v["text"], str):
        return "text_not_string", None
    return "accepted", v


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def post_fields(v):
    ca = v.get("created_at")
    created = None
    if isinstance(ca, str) and CREATED.match(ca):
        created = dt.datetime.strptime(ca, "%a %b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
    user = v.get("user")
    coords = v.get("coordinates")
    inner = coords.get("coordinates") if isinstance(coords, dict) else None
    lon = _num(inner[0]) if isinstance(inner, list) and len(inner) > 0 else None
    lat = _num(inner[1]) if isinstance(inner, list) and len(inner) > 1 else None
    lang = v.get("lang")
    return (_int(v.get("id")), created, _int(user.get("id")) if isinstance(user, dict) else None,
            lang if isinstance(lang, str) else None, lon, lat, v["text"])
