"""A line-by-line Python decoder used only to check the Spark jobs.

It follows the same rules in the most direct way: walk each file's lines in
order, keep the header, remember every opened section and attach each data
record to the latest earlier opening of its key.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile

_FIELD = re.compile(r'((?:[^,"]|"[^"]*")*),')
_TIME = re.compile(r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
_INT = re.compile(r"^[+-]?[0-9]{1,10}$")


def split(line: str) -> list[str]:
    return _FIELD.findall(line.rstrip(",") + ",")


def _get(f: list[str], i: int):
    return f[i - 1] if len(f) >= i else None


def _version(text):
    return int(text) if text is not None and _INT.match(text) else None


def _publish(date, time):
    if date is None or time is None:
        return None
    text = f"{date} {time}"
    if not _TIME.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
    except ValueError:
        return None


def decode(path: str, lines: list[tuple[int, str]]) -> list[tuple]:
    """Scan rows of one file: the fourteen scan columns, in line order."""
    good = []
    for n, v in sorted(lines):
        if v == "" or v.count('"') % 2:
            continue
        if v.split(",", 1)[0] not in ("C", "I", "D"):
            continue
        good.append((n, v))
    header = (None,) * 8
    for n, v in good:
        f = split(v)
        if n == 1 and v.startswith("C,") and (_get(f, 2) or "") != '"END OF REPORT"':
            header = (
                _get(f, 2) or "",
                _get(f, 3) or "",
                _get(f, 4) or "",
                _get(f, 5) or "",
                _publish(_get(f, 6), _get(f, 7)),
                _get(f, 8) or "",
                _get(f, 9) or "",
                _get(f, 10) or "",
            )
    opened: dict[tuple, list[str]] = {}
    out = []
    for n, v in good:
        f = split(v)
        key = (_get(f, 2), _get(f, 3), _version(_get(f, 4)))
        if v.startswith("I,"):
            opened[key] = f[4:]
        elif v.startswith("D,") and key in opened and None not in key:
            out.append((path, *header, *key, tuple(opened[key]), tuple(f[4:])))
    return out


def archive_lines(path: str, content: bytes) -> list[tuple[int, str]] | None:
    """Lines of the ``<stem>.CSV`` member, or None when it cannot be read."""
    if not path.endswith(".zip"):
        return None
    member = posixpath.basename(path)[: -len(".zip")] + ".CSV"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            if member not in zf.namelist():
                return None
            raw = zf.read(member)
    except (zipfile.BadZipFile, OSError, EOFError, ValueError):
        return None
    text = raw.decode("utf-8", errors="replace")
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts.pop()
    return [(i + 1, p[:-1] if p.endswith("\r") else p) for i, p in enumerate(parts)]
