"""Row comparison of a Spark DataFrame with the rows of a DuckDB query,
ignoring row order."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame and the query return the same columns and the same
    multiset of rows."""
    got = rows_of(df)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert df.columns == cols
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
