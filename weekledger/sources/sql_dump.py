"""Parse rows from the INSERT statements of a SQL dump without a database.

Each statement is one line. Lines are split into tuples and parsed with regular expressions in the JVM,
with no shuffle. All quantifiers in the patterns are possessive, so a line of any length is parsed in
linear time and constant stack space.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import AMOUNT_COLUMNS
from weekledger.functions.parsing import AMOUNT_PATTERN, DATE_PATTERN, matches_fully
from weekledger.operators.joins import lookup_join
from weekledger.sources.tables import (
    CUSTOMERS,
    DUMP_LINES,
    FACT_KEY,
    FACTS,
    Source,
    Table,
)
from weekledger.storage import materialize

# Patterns for warehouse-issued ids and for any value that a bigint column could hold.
ISSUED_ID_PATTERN = "[0-9]{1,18}"
ANY_ID_PATTERN = "-?[0-9]{1,19}"

FACT_FIELDS = (*FACT_KEY, *AMOUNT_COLUMNS)

_STRING_LITERAL_PATTERN = r"'[^'\\]*+(?:\\(?s:.)[^'\\]*+)*+'"
_ESCAPES = {r"\n": "\n", r"\r": "\r", r"\t": "\t"}


def read_dump_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read numbered lines from the source's ``dump_lines`` table, falling back to its ``*.sql`` files."""
    try:
        return DUMP_LINES.read(spark, source, "line_id", "line")
    except FileNotFoundError:
        if isinstance(source, Mapping):
            raise
        return read_dump_files(spark, str(source))


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump file or a directory of dump files, numbering lines from 1 in file name order.

    Large files are read in splits. Only the per-split line counts are sorted; a line's number
    is its position within its split plus the number of lines in all preceding splits.
    """
    raw_lines = spark.read.option("pathGlobFilter", "*.sql{,.gz,.bz2}").text(path)
    if not raw_lines.inputFiles():
        raise FileNotFoundError(
            f"{path} holds neither a {DUMP_LINES.name} table nor .sql files"
        )
    lines = materialize(
        raw_lines.selectExpr(
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.expr("count(*) AS lines"), F.expr("max(place) AS last_place"))
        .selectExpr(
            "file_name",
            "split",
            "sum(lines) OVER (ORDER BY file_name, split) - last_place AS shift",
        )
    )
    lines_with_offsets = lookup_join(
        lines, materialize(split_offsets), ["file_name", "split"]
    )
    return lines_with_offsets.selectExpr(
        "place + shift AS line_id", "file_name", "line"
    )


def _extract_insert_statements(lines: DataFrame, table: Table) -> DataFrame:
    """Return ``line_id`` and the ``body`` after VALUES for each INSERT into exactly this table."""
    prefix = f"INSERT INTO `{table.name}` VALUES "
    inserts = lines.filter(F.col("line").startswith(prefix))
    return inserts.selectExpr("line_id", f"substring(line, {len(prefix) + 1}) AS body")


def _explode_matches(statements: DataFrame, pattern: str, group: int = 0) -> DataFrame:
    """Return ``line_id``, ``tuple_no`` and ``text`` for every match of ``pattern`` in a statement's body."""
    matches = F.posexplode(F.regexp_extract_all("body", F.lit(pattern), group)).alias(
        "place", "text"
    )
    return statements.select("line_id", matches).selectExpr(
        "line_id", "place + 1 AS tuple_no", "text"
    )


def parse_fact_tuples(
    lines: DataFrame, id_pattern: str = ISSUED_ID_PATTERN
) -> DataFrame:
    """Parse every fact tuple into typed columns, with a rejection ``reason`` if it is invalid."""
    field_patterns = [
        f"'{DATE_PATTERN}'",
        id_pattern,
        id_pattern,
        AMOUNT_PATTERN,
        AMOUNT_PATTERN,
        AMOUNT_PATTERN,
    ]
    is_well_formed = matches_fully(
        "text",
        r"\(" + ",".join(f"(?:NULL|{pattern})" for pattern in field_patterns) + r"\)",
    )
    field_exprs = [
        "substring(fields[0], 2, 10)",
        *(f"get(fields, {index})" for index in range(1, len(FACT_FIELDS))),
    ]
    cast_exprs = [
        f"try_cast({expr} AS {FACTS.types[name]}) AS {name}"
        for name, expr in zip(FACT_FIELDS, field_exprs)
    ]
    return (
        _explode_matches(_extract_insert_statements(lines, FACTS), r"\([^)]*+\)?")
        .withColumns(
            {
                "fields": F.expr("split(substring(text, 2, length(text) - 2), ',')"),
                "well_formed": is_well_formed,
            }
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "line_id",
            "tuple_no",
            *FACT_FIELDS,
            "text",
            f"""CASE WHEN NOT endswith(text, ')') THEN 'cut_off'
                     WHEN NOT well_formed THEN if(size(fields) = {len(FACT_FIELDS)}, 'malformed_field', 'field_count')
                     WHEN NOT startswith(text, '(NULL')
                          AND NOT coalesce(try_cast(substring(text, 3, 10) AS date) >= DATE'1000-01-01', false)
                          THEN 'impossible_date'
                     WHEN {id_pattern != ISSUED_ID_PATTERN} AND ((customer_id IS NULL) != (fields[1] = 'NULL')
                          OR (campaign_id IS NULL) != (fields[2] = 'NULL')) THEN 'id_out_of_range'
                END AS reason""",
        )
    )


def _build_customer_pattern(id_pattern: str) -> str:
    return rf"\(({id_pattern}),(NULL|{_STRING_LITERAL_PATTERN}),(NULL|{_STRING_LITERAL_PATTERN})\)"


def _decode_literal(literal: Column) -> Column:
    """Decode a SQL literal that is either NULL or a quoted string.

    After splitting on escaped backslashes, every remaining backslash starts an escape sequence,
    so each part can be unescaped with simple replacements.
    """

    def unescape(part: Column) -> Column:
        for escape, character in _ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(character))
        return F.replace(part, F.lit("\\"))

    unquoted = F.substring(literal, 2, F.length(literal) - 2)
    return F.when(
        literal != "NULL",
        F.array_join(F.transform(F.split(unquoted, r"\\\\"), unescape), "\\"),
    )


def _with_customer_fields(tuples: DataFrame, pattern: str) -> DataFrame:
    customer_id, name, segment = (
        F.regexp_extract("text", rf"\A{pattern}\z", group) for group in (1, 2, 3)
    )
    return tuples.withColumns(
        {
            "customer_id": customer_id.try_cast("bigint"),
            "customer_name": _decode_literal(name),
            "segment": _decode_literal(segment),
        }
    )


def parse_leading_customer_tuples(lines: DataFrame) -> DataFrame:
    """Parse each statement's customer tuples, stopping at the first malformed or truncated one."""
    pattern = _build_customer_pattern(ISSUED_ID_PATTERN)
    tuples = _explode_matches(
        _extract_insert_statements(lines, CUSTOMERS),
        rf"(?:\A|\G(?!\A),)({pattern})",
        group=1,
    )
    return _with_customer_fields(tuples, pattern).drop("text")


def get_unparsed_customer_text(lines: DataFrame) -> DataFrame:
    """Return ``line_id`` and the ``text`` that :func:`parse_leading_customer_tuples` skips in malformed statements."""
    pattern = _build_customer_pattern(ISSUED_ID_PATTERN)
    remainder = F.regexp_replace("body", rf"\A{pattern}(?:,{pattern})*+,?", "")
    return (
        _extract_insert_statements(lines, CUSTOMERS)
        .select("line_id", remainder.alias("text"))
        .filter(~matches_fully("text", r";\s*"))
    )


def parse_all_customer_tuples(lines: DataFrame) -> DataFrame:
    """Parse every customer tuple, continuing past invalid ones and giving them a rejection ``reason``."""
    pattern = _build_customer_pattern(f"NULL|{ANY_ID_PATTERN}")
    closed_pattern = rf"\((?:[^')]++|{_STRING_LITERAL_PATTERN})*+\)"
    tuples = _with_customer_fields(
        _explode_matches(
            _extract_insert_statements(lines, CUSTOMERS),
            rf"{closed_pattern}|\((?s:.)*+",
        ),
        pattern,
    )
    reason = (
        F.when(~matches_fully("text", closed_pattern), "cut_off")
        .when(~matches_fully("text", pattern), "malformed_field")
        .when(
            F.expr("customer_id IS NULL AND NOT startswith(text, '(NULL')"),
            "id_out_of_range",
        )
    )
    return tuples.withColumn("reason", reason)
