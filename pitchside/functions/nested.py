"""Nested and semi-structured values: records, lists, maps and Python-literal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_picture_url(pics="pics") -> Column:
    """First url of the first picture record; null when there is no picture or no url."""
    return F.get(F.get(_col(pics), 0)["url"], 0)


def response_fields(resp="resp", prefix: str = "resp_") -> list[Column]:
    """Owner-reply record flattened to ``resp_time`` and ``resp_text`` (null when there is no reply)."""
    r = _col(resp)
    return [r["time"].alias(f"{prefix}time"), r["text"].alias(f"{prefix}text")]


# A Python-literal scalar: an optional u prefix, then a single- or double-quoted body.
_QUOTED_SCALAR = r"""^\s*u?['"](.*)['"]\s*$"""
# One entry of a flat Python dict whose value is True; group 1 is the key text.
_TRUE_ENTRY = r"""u?['"]([^'"]*)['"]\s*:\s*True\b"""
_DICT_SHAPE = r"^\s*\{.*\}\s*$"


def literal_scalar(c) -> Column:
    """Python-literal text to a plain string: ``u'casual'`` and ``'casual'`` give ``casual``.

    The bare text ``None`` is null; unquoted text passes through unchanged.
    """
    x = _col(c)
    unquoted = F.when(x.rlike(_QUOTED_SCALAR), F.regexp_extract(x, _QUOTED_SCALAR, 1)).otherwise(x)
    return F.when(F.trim(x) == "None", F.lit(None).cast("string")).otherwise(unquoted)


def literal_true_keys(c) -> Column:
    """Keys whose value is ``True`` in a flat Python-literal dict text, in written order.

    ``{}`` gives an empty list; null, ``None`` or any text that is not a dict gives null.
    Keys lose their quotes and an optional ``u`` prefix.
    """
    x = _col(c)
    return F.when(x.rlike(_DICT_SHAPE), F.regexp_extract_all(x, F.lit(_TRUE_ENTRY), 1))


def append_if_absent(arr, value) -> Column:
    """Append ``value`` to ``arr`` when both are non-null and the value is not already present."""
    a, v = _col(arr), _col(value)
    return F.when(a.isNotNull() & v.isNotNull() & ~F.array_contains(a, v), F.array_append(a, v)).otherwise(a)


def map_value(m, key: str) -> Column:
    """Value of ``key`` in a map column, null when the map or the key is missing."""
    return F.try_element_at(_col(m), F.lit(key))
