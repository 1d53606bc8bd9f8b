"""Parse raw JSON bodies into typed rows annotated with their constraint violations."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    map_keys,
    struct,
    transform,
    when,
    zip_with,
)

from playmart.functions import json_text
from playmart.operators import constraints
from playmart.operators.constraints import VIOLATIONS, Rule
from playmart.tables import TableSpec

SOURCE_LOCATION_COLUMNS = ("file_path", "line_no", "object_no")

_PATH = re.compile(
    r"\$(?:\.([^.\[\]*]+)|\['([^']*)'\])((?:\.[^.\[\]*]+|\['[^']+'\]|\[\d+\])*)"
)


class JsonPath(NamedTuple):
    """A top-level key and, for a nested value, the subpath under that key."""

    key: str
    below: str = ""


def paths_by_name(spec: TableSpec) -> dict[str, JsonPath]:
    """Map each column to the top-level JSON key with exactly the same name."""
    return {column: JsonPath(column) for column in spec.columns}


def paths_by_position(spec: TableSpec, path_list: Sequence[str]) -> dict[str, JsonPath]:
    """Map columns by position to JSON paths such as ``$.key`` or ``$['key'].inner[0]``."""
    if len(path_list) != len(spec.columns):
        raise ValueError(
            f"{spec.name} needs one JSON path for each of its {len(spec.columns)} columns, "
            f"not {len(path_list)}"
        )
    paths = {}
    for column, path in zip(spec.columns, path_list):
        match = _PATH.fullmatch(path)
        if not match:
            raise ValueError(
                f"{path!r}, given for {column}, is no JSON path to a single value"
            )
        paths[column] = JsonPath(match[1] or match[2], match[3])
    return paths


def with_objects(bodies_df: DataFrame, text_expr: str = "body") -> DataFrame:
    """Add ``objects``: each JSON object's 1-based ``object_no``, ``raw_text`` and ``members``.

    ``flat_text`` is the flattened text from which the members were parsed.

    A body containing anything other than objects and whitespace gets one entry with
    ``object_no`` 0. Parsing is skipped for rows where the SQL expression ``text_expr`` is null.
    """
    objects_sql = """if(
        exists(parsed, members -> members IS NULL),
        array(struct(0 AS object_no, body AS raw_text, NULL AS flat_text, NULL AS members)),
        transform(texts, (text, i) -> struct(
            i + 1 AS object_no, text AS raw_text, flat[i] AS flat_text, parsed[i] AS members)))"""
    return (
        bodies_df.withColumn("texts", json_text.split_json_objects(expr(text_expr)))
        .withColumn("flat", transform("texts", json_text.flattened))
        .withColumn("parsed", transform("flat", json_text.parse_object))
        .selectExpr(*bodies_df.columns, f"{objects_sql} AS objects")
    )


def parse_and_validate_bodies(
    bodies_df: DataFrame, spec: TableSpec, paths: Mapping[str, JsonPath]
) -> DataFrame:
    """Return one row per JSON object with the table's columns, source location and ``faults``.

    Invalid rows keep their ``raw_text``. A malformed body yields one row with ``object_no`` 0, and
    a blank body one with a null ``object_no``. Plain bodies take a fast path straight into typed
    columns; the rest fall back to per-value extraction in the same pass.
    """
    key_types = {paths[column].key: dtype for column, dtype in spec.columns.items()}
    has_fast_path = len(key_types) == len(paths) and not any(
        path.below for path in paths.values()
    )
    is_plain = (
        json_text.is_plain_object("body", key_types) if has_fast_path else lit(False)
    )
    objects_df = with_objects(
        bodies_df.withColumn("is_plain", is_plain), "if(is_plain, NULL, body)"
    )
    objects = _convert_objects(spec)
    if has_fast_path:
        objects = when(col("is_plain"), _parse_plain_object(spec, key_types)).otherwise(
            objects
        )
    typed_df = (
        _with_column_texts(objects_df, [paths[column] for column in spec.columns])
        .select("file_path", "line_no", objects.alias("objects"))
        .selectExpr("file_path", "line_no", "inline_outer(objects)")
        .selectExpr(*SOURCE_LOCATION_COLUMNS, "raw_text", "texts", "typed.*")
    )
    violations = when(expr("object_no = 0"), constraints.MALFORMED).when(
        expr("object_no > 0"), constraints.evaluate_rules(_build_load_rules(spec))
    )
    return typed_df.withColumn(VIOLATIONS, violations).selectExpr(
        *spec.columns,
        *SOURCE_LOCATION_COLUMNS,
        VIOLATIONS,
        f"if({VIOLATIONS} IS NULL, NULL, raw_text) AS raw_text",
    )


def drop_blank_bodies(validated_df: DataFrame) -> DataFrame:
    """Drop the placeholder rows for blank bodies, which are neither loaded nor rejected."""
    return validated_df.where("object_no IS NOT NULL")


def count_bodies() -> Column:
    """Count the source bodies of validated rows, including blank and malformed bodies."""
    return expr("count_if(coalesce(object_no, 0) <= 1)")


def _parse_plain_object(spec: TableSpec, key_types: Mapping[str, str]) -> Column:
    """Parse a plain body, whose numeric casts cannot fail, into ``_convert_objects`` format."""
    typed_struct = json_text.parse_plain_object("body", key_types).cast(
        f"struct<{spec.ddl}>"
    )
    metadata_exprs = [
        "1 AS object_no",
        "body AS raw_text",
        "CAST(NULL AS array<string>) AS texts",
    ]
    return array(struct(*map(expr, metadata_exprs), typed_struct.alias("typed")))


def _with_column_texts(bodies_df: DataFrame, paths: Sequence[JsonPath]) -> DataFrame:
    """Add ``column_texts``: the string value at each path, for every entry in ``objects``."""
    keys, subpaths = (lit(list(part)) for part in zip(*paths))
    nested_paths = sorted({path.below for path in paths if path.below})

    def extract_texts(obj: Column, member_values: Column) -> Column:
        def extract_text(key: Column, subpath: Column) -> Column:
            position = array_position(map_keys(obj.members), key).cast("int")
            value = get(member_values, position - 1)
            nested_value = call_function(
                "get_json_object", value, concat(lit("$"), subpath)
            )
            fallbacks = (
                when(subpath == p, json_text.extract_deeply_nested_value(value, p))
                for p in nested_paths
            )
            return when(subpath == "", value).otherwise(
                coalesce(nested_value, *fallbacks)
            )

        return zip_with(keys, subpaths, extract_text)

    values = transform(
        "objects", lambda o: json_text.extract_member_values(o.flat_text, o.members)
    )
    return bodies_df.withColumn(
        "column_texts", zip_with("objects", values, extract_texts)
    )


def _convert_objects(spec: TableSpec) -> Column:
    """Return each object with its column ``texts`` and a ``typed`` struct of the cast values."""
    typed_fields_sql = ", ".join(
        (
            f"texts[{i}] AS `{column}`"
            if dtype == "string"
            else f"{json_text.build_number_cast_sql(f'texts[{i}]', dtype)} AS `{column}`"
        )
        for i, (column, dtype) in enumerate(spec.columns.items())
    )
    return expr(f"""zip_with(objects, column_texts, (found, texts) -> struct(
                found.object_no AS object_no, found.raw_text AS raw_text,
                texts AS texts, struct({typed_fields_sql}) AS typed))""")


def _build_load_rules(spec: TableSpec) -> list[Rule]:
    """Build validation rules in column order. A null number with non-null text is a failed cast."""
    rules = []
    for i, column in enumerate(spec.columns):
        if column in spec.required:
            rules.append(
                Rule(column, "not_null", f"`{column}` IS NULL AND texts[{i}] IS NULL")
            )
        if column in spec.text_columns:
            rules.append(constraints.too_long(column, spec.text_limit))
        else:
            cast_failed = f"`{column}` IS NULL AND texts[{i}] IS NOT NULL"
            rules.append(Rule(column, "bad_number", cast_failed))
    return rules
