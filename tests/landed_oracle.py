"""Plain-Python statements of what the landed-line queries return, line by line."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO_T = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
ISO_SPACE = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


def load(line):
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def entity(path):
    m = re.search(r"(?:^|/)\d{4}-\d{2}-\d{2}/([^/]+)/", path)
    return m.group(1) if m else ""


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def exact_id(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    n = int(s)
    return n if -2**63 <= n < 2**63 else None


def parse_time(s):
    if s is None:
        return None
    m = ISO_T.match(s) or ISO_SPACE.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec = (int(x) for x in m.groups()[:6])
    frac = m.group(7) if m.re is ISO_T else None
    zone = m.group(8) if m.re is ISO_T else None
    try:
        t = dt.datetime(y, mo, d, h, mi, sec)
    except ValueError:
        return None
    if frac:
        t += dt.timedelta(microseconds=int(frac[1:].ljust(6, "0")))
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 23 or mm > 59:
            return None
        t -= sign * dt.timedelta(hours=hh, minutes=mm)
    return t
