"""A plain-Python reading of flow CSV exports, used as the brute-force reference."""

import csv
import re

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SPECIAL = re.compile(r"^[+-]?(nan|inf|infinity)$", re.I)


def split_line(text):
    return next(csv.reader([text])) if text else [""]


def files(rows):
    """{file_name: (header, [(line_no, text, cells)])} from (file_name, line_no, text) rows."""
    by_file = {}
    for f, n, t in rows:
        by_file.setdefault(f, []).append((n, t))
    out = {}
    for f, lines in by_file.items():
        lines.sort()
        header = None
        data = []
        for n, t in lines:
            t = t[:-1] if t.endswith("\r") else t
            if n == 1:
                header = split_line(t.lstrip("﻿") if t.startswith("﻿") else t)
                continue
            if t == "":
                continue
            data.append((n, t, split_line(t)))
        out[f] = (header, data)
    return out


def label_position(header):
    for i, h in enumerate(header):
        if h.strip().lower() == "label":
            return i
    return None


def to_number(cell):
    if cell is None:
        return None
    t = cell.strip()
    if DECIMAL.match(t):
        return float(t)
    if SPECIAL.match(t):
        low = t.lower().lstrip("+")
        if low.lstrip("-") == "nan":
            return float("nan")
        return float("-inf") if low.startswith("-") else float("inf")
    return None
