"""Reference implementation of the load rules, one body at a time, using ``json`` and ``decimal``."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from playmart.tables import STAGING_EVENTS, STAGING_SONGS, TableSpec
from tests.support.rows import LOG_KEYS

_WHITESPACE = " \t\r\n"
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")
_RANGES = {
    "int": range(-(2**31), 2**31),
    "bigint": range(-(2**63), 2**63),
    "decimal(18,0)": range(1 - 10**18, 10**18),
}


class RejectedRecord(NamedTuple):
    file_path: str
    line_no: int
    object_no: int
    reason: str
    column_name: str | None


class LoadResult(NamedTuple):
    """The accepted rows, the source file of each row, and the rejected records."""

    rows: list[dict]
    files: list[str]
    rejects: list[RejectedRecord]


class _ValidationError(Exception):
    """Raised with the rejection reason and column name when an object fails validation."""


def _reject_constant(constant: str):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_constant=_reject_constant, parse_int=str, parse_float=str
)


def parse_objects(body: str) -> list[dict] | None:
    """Parse each JSON object into a dict of text values; return None if the body is malformed."""
    objects, remaining = [], body.lstrip(_WHITESPACE)
    while remaining:
        try:
            value, end = _DECODER.raw_decode(remaining)
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        objects.append(_parse_members(remaining[1 : end - 1]))
        remaining = remaining[end:].lstrip(_WHITESPACE)
    return objects


def _parse_members(remaining: str) -> dict:
    members = {}
    while remaining := remaining.lstrip(_WHITESPACE + ","):
        key, end = _DECODER.raw_decode(remaining)
        remaining = remaining[end:].lstrip(_WHITESPACE + ":")
        value, end = _DECODER.raw_decode(remaining)
        members[key] = (
            value if value is None or isinstance(value, str) else remaining[:end]
        )
        remaining = remaining[end:]
    return members


def _convert(text: str | None, spec: TableSpec, column: str):
    dtype = spec.columns[column]
    if text is None:
        if column in spec.required:
            raise _ValidationError("not_null", column)
        return None
    if dtype == "string":
        if len(text.encode()) > spec.text_limit:
            raise _ValidationError("too_long", column)
        return text
    if not _NUMBER.fullmatch(text) or Decimal(text).copy_abs() > 10**20:
        raise _ValidationError("bad_number", column)
    rounded = int(Decimal(text).to_integral(ROUND_HALF_UP))
    is_decimal = dtype.startswith("decimal")
    if rounded not in _RANGES[dtype] or not (is_decimal or rounded == Decimal(text)):
        raise _ValidationError("bad_number", column)
    return Decimal(rounded) if is_decimal else rounded


def load(raw_records, spec: TableSpec, keys) -> LoadResult:
    result = LoadResult([], [], [])
    for record in raw_records:
        location = (record["file_path"], record.get("line_no", 1))
        objects = parse_objects(record["body"])
        if objects is None:
            result.rejects.append(RejectedRecord(*location, 0, "malformed", None))
        for object_no, members in enumerate(objects or [], start=1):
            try:
                row = {
                    c: _convert(members.get(key), spec, c)
                    for c, key in zip(spec.columns, keys)
                }
            except _ValidationError as error:
                result.rejects.append(RejectedRecord(*location, object_no, *error.args))
            else:
                result.rows.append(row)
                result.files.append(record["file_path"])
    return result


def load_logs(lines) -> LoadResult:
    return load(lines, STAGING_EVENTS, LOG_KEYS)


def load_songs(files) -> LoadResult:
    return load(files, STAGING_SONGS, STAGING_SONGS.columns)
