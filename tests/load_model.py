"""A plain-Python, row-by-row model of the validated loads, used as a test oracle.

It follows the load rules literally: a row is valid when it passes its own
checks and names accepted parents; a valid row is accepted unless an earlier
valid row (accepted or not) shares one of its unique keys, and rows tied for
first place are all refused.  Quadratic per key group, so only for small tables.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pyarrow.parquet as pq

from lectern.sources import LOAD_ORDER, SPECS


def fold(text):
    """Case-, accent- and trailing-space-insensitive form of a text."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text.rstrip(" "))
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def _is_date(text) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def _row_ok(spec, r) -> bool:
    for c in spec.required:
        if r[c] is None:
            return False
    for c, n in spec.max_chars.items():
        if r[c] is not None and len(r[c].rstrip(" ")) > n:
            return False
    for c in spec.text_dates:
        if r[c] is not None and not _is_date(r[c]):
            return False
    for c, (lo, hi) in list(spec.int_ranges.items()) + list(spec.value_ranges.items()):
        if r[c] is not None and not (lo <= r[c] <= hi):
            return False
    for c, labels in spec.enums.items():
        if r[c] is not None and fold(r[c]) not in labels:
            return False
    return True


def _label(spec, c, v):
    if c in spec.enums and v is not None:
        return fold(v)
    if c in spec.text_dates and v is not None:
        return dt.date.fromisoformat(v)
    return v


def _arrival(spec, r):
    return tuple((0, r[c]) if r[c] is not None else (-1, 0) for c in spec.arrival)


def load_model(root: str, name: str, accepted_parents: dict[str, list[dict]]) -> list[dict]:
    spec = SPECS[name]
    rows = pq.read_table(f"{root}/{name}.parquet").to_pylist()
    cols = spec.column_names
    distinct = list({tuple(r[c] for c in cols): r for r in rows}.values())
    parent_keys = {fk: {tuple(p[c] for c in fk.parent_columns) for p in accepted_parents[fk.parent]}
                   for fk in spec.foreign_keys}
    valid = []
    for r in distinct:
        if not _row_ok(spec, r):
            continue
        ok = True
        for fk in spec.foreign_keys:
            if tuple(r[c] for c in fk.columns) not in parent_keys[fk]:
                ok = False
        if ok:
            valid.append(r)

    def key_of(key, r):
        return tuple(fold(r[c]) if c in key.collated else r[c] for c in key.columns)

    groups = []
    for key in spec.unique_keys:
        by_key: dict = {}
        for i, r in enumerate(valid):
            by_key.setdefault(key_of(key, r), []).append(i)
        groups.append((key, by_key))

    accepted = []
    for i, r in enumerate(valid):
        keep = True
        for key, by_key in groups:
            k = key_of(key, r)
            if any(v is None for v in k):
                continue
            for j in by_key[k]:
                if j == i:
                    continue
                if spec.arrival is None or _arrival(spec, valid[j]) <= _arrival(spec, r):
                    keep = False
                    break
            if not keep:
                break
        if keep:
            accepted.append({c: _label(spec, c, r[c]) for c in cols})
    return accepted


def load_all(root: str) -> dict[str, list[dict]]:
    out: dict[str, list[dict]] = {}
    for name in LOAD_ORDER:
        out[name] = load_model(root, name, out)
    return out
