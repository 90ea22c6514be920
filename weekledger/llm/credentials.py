"""Detect and mask credentials by linking their parts, using only built-in Spark functions.

A working credential has up to three parts: an identifier, a secret and an endpoint. Strong matches
are reported on their own. Weak matches, such as a user name, a short password or a host, are common,
so they are reported only when a complementary part occurs nearby in the same paragraph or section.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekledger.llm.corpus import select_id_and_text, row_key
from weekledger.storage import materialize


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one part of a credential, with a single capture group for the value.

    ``least`` is the minimum value length for a candidate, and ``strong`` the minimum for a strong match.
    ``clue`` is a much cheaper prefilter regex that must match within every match of ``pattern``.
    """

    kind: str
    role: str
    pattern: str
    least: int = 0
    strong: int | None = None
    weak_kind: str | None = None
    clue: str | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/]"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        least=4,
        strong=12,
        weak_kind="password",
        clue=r"""[:=](?<=(?:["'\x20]|(?i:word|passwd|secret|token|key))[:=])""",
    ),
    CredentialPattern(
        "access", "identifier", r"(AKIA[A-Z0-9]{14,})", strong=18, clue="AKIA"
    ),
    CredentialPattern("hex", "secret", r"([0-9a-f]{16,})", strong=16),
    CredentialPattern(
        "login",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account(?:_?name)?|(?:client|key)_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9@_.-]+)",
        least=3,
    ),
    CredentialPattern(
        "key",
        "secret",
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z])(?={_BASE64}*[0-9])"
        rf"({_BASE64}{{32,88}}+(?!{_BASE64})={{0,2}})",
        clue="[0-9](?:[A-Za-z+/]|(?<=[A-Za-z+/][0-9]))",
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        r"(?i)(?<![a-z0-9])([a-z][a-z0-9+]{1,15}+://(?:[^\s/@]{1,256}+@)?[a-z0-9.-]*[a-z0-9](?::[0-9]{2,5})?"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z0-9+]{{2,16}}://)[a-z0-9.-]+[a-z0-9](?::[0-9]{{2,5}})?"
        r"|[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5})",
    ),
    # A blank line or a section heading such as [production] starts a new scope.
    CredentialPattern(
        "border", "border", r"(\n[\x20\t\r]*(?=\n|\[[^\]\n]{1,80}\][\x20\t\r]*\n))"
    ),
)


def _find_matches(rank: int) -> Column:
    """Return the lengths of each match of a pattern, its value and the preceding gap. Values are not retained."""
    text = F.col("text")
    pattern = F.lit(CREDENTIAL_PATTERNS[rank].pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        char_lengths = (
            F.length(segment[name]).alias(name) for name in ("gap", "whole", "value")
        )
        byte_lengths = (
            F.octet_length(segment[name]).alias(f"{name}_bytes")
            for name in ("gap", "whole")
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("number"),
            *char_lengths,
            *byte_lengths,
        )

    passes_prefilter = (
        text.rlike(CREDENTIAL_PATTERNS[rank].clue)
        if CREDENTIAL_PATTERNS[rank].clue
        else F.lit(True)
    )
    return F.when(
        passes_prefilter & F.regexp_like(text, pattern),
        F.transform(segments, measure_segment),
    ).otherwise(F.array())


def _scan(docs: DataFrame) -> DataFrame:
    """Scan the texts in a single pass, skipping context patterns unless a secret or strong pattern matches."""
    primary_ranks = [
        rank
        for rank, pattern in enumerate(CREDENTIAL_PATTERNS)
        if pattern.strong or pattern.role == "secret"
    ]
    context_ranks = [
        rank for rank in range(len(CREDENTIAL_PATTERNS)) if rank not in primary_ranks
    ]
    texts = select_id_and_text(docs, row_key(docs)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    primary_matches = texts.withColumn(
        "matches", F.concat(*map(_find_matches, primary_ranks))
    )
    matches = F.when(
        F.size("matches") > 0, F.concat("matches", *map(_find_matches, context_ranks))
    )
    return materialize(primary_matches.select("row_key", matches.alias("matches")))


def _pattern_attribute(attribute: str) -> Column:
    return F.array(
        *(F.lit(getattr(pattern, attribute)) for pattern in CREDENTIAL_PATTERNS)
    )[F.col("rank")]


def _explode_candidates(scanned_docs: DataFrame) -> DataFrame:
    """Return one row per candidate, with its code point offsets, byte offsets and scope index."""
    pattern_window = Window.partitionBy("row_key", "rank").orderBy("number")
    doc_window = Window.partitionBy("row_key").orderBy("start")
    is_strong = F.coalesce(F.col("value") >= _pattern_attribute("strong"), F.lit(False))
    return (
        scanned_docs.filter("matches IS NOT NULL")
        .dropDuplicates(["row_key"])
        .select("row_key", F.inline("matches"))
        .filter("whole IS NOT NULL")
        .withColumn("end", F.sum(F.col("gap") + F.col("whole")).over(pattern_window))
        .withColumn(
            "end_byte",
            F.sum(F.col("gap_bytes") + F.col("whole_bytes")).over(pattern_window),
        )
        .withColumn("start_byte", F.col("end_byte") - F.col("whole_bytes"))
        .withColumns(
            {
                "start": F.col("end") - F.col("whole"),
                "role": _pattern_attribute("role"),
                "strong": is_strong,
            }
        )
        .withColumn("scope", F.count_if(F.col("role") == "border").over(doc_window))
        .filter(
            (F.col("role") != "border")
            & (F.col("value") >= _pattern_attribute("least"))
        )
        .withColumn(
            "kind",
            F.coalesce(
                F.when(~F.col("strong"), _pattern_attribute("weak_kind")),
                _pattern_attribute("kind"),
            ),
        )
        .select(
            "row_key",
            "scope",
            "start",
            "end",
            "start_byte",
            "end_byte",
            "rank",
            "kind",
            "role",
            "strong",
        )
    )


def _link_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a complementary part within ``reach`` characters.

    The range join is binned by text offset, so only nearby candidates are compared, however many a scope has.
    """
    bin_size = max(reach, 64)

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_expr = f"sequence(greatest(start - {margin}, 0) DIV {bin_size}, (end + {margin}) DIV {bin_size})"
        return df.selectExpr("*", f"explode({bins_expr}) AS cell")

    join_condition = F.expr(
        f"""weak.row_key = other.row_key AND weak.scope = other.scope AND weak.cell = other.cell
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {reach}
        AND (weak.role = 'secret') != (other.role = 'secret')"""
    )
    weak_candidates = explode_bins(candidates.filter("NOT strong"), reach).alias("weak")
    return (
        weak_candidates.join(
            explode_bins(candidates, 0).alias("other"), join_condition, "left_semi"
        )
        .drop("cell")
        .distinct()
    )


def _select_findings(scanned_docs: DataFrame, reach: int) -> DataFrame:
    candidates = materialize(_explode_candidates(scanned_docs))
    return candidates.filter("strong").unionByName(
        _link_weak_candidates(candidates, reach)
    )


def find_credentials(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its strong findings and linked weak findings.

    A secret is linked to an identifier or endpoint at most ``reach`` characters away in the same scope,
    and vice versa. A span has ``start`` and exclusive ``end`` in code points, ``kind`` and ``strong``.
    Spans of different kinds may overlap; they are sorted by start, then in ``CREDENTIAL_PATTERNS`` order.

    Null and empty texts have no spans. Texts are scanned in full, regardless of length. Each row is
    evaluated on its own text, even if its id is null or duplicated. Other columns are ignored.
    """
    scanned_docs = _scan(docs)
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rank", "end", "kind", "strong"))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    findings = (
        _select_findings(scanned_docs, reach)
        .groupBy("row_key")
        .agg(spans.alias("spans"))
    )
    return scanned_docs.join(findings, "row_key", "left").selectExpr(
        "row_key.doc_id", "coalesce(spans, array()) AS spans"
    )


def _mask_text(
    text: Column, unmasked_spans: Column, tail_offset: Column, mask: str
) -> Column:
    """Concatenate the ``unmasked_spans`` and the text from ``tail_offset`` onward, separated by ``mask``.

    Slicing by code point would rescan the text for each span. Instead, its bytes are bound to
    a lambda argument so that they are evaluated only once.
    """

    def mask_bytes(data: Column) -> Column:
        segments = F.transform(
            unmasked_spans,
            lambda gap: F.substr(data, gap.covered + 1, gap.start_byte - gap.covered),
        )
        return F.array_join(
            F.array_append(segments, F.substr(data, tail_offset + 1)).cast(
                "array<string>"
            ),
            mask,
        )

    return F.when(tail_offset.isNull(), text).otherwise(
        F.transform(F.array(F.make_valid_utf8(text).cast("binary")), mask_bytes)[0]
    )


def mask_credentials(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = 256
) -> DataFrame:
    """Replace every span reported by :func:`find_credentials` with ``mask``.

    Overlapping spans are merged into one mask. All rows and columns are preserved, and texts without findings,
    including nulls, are unchanged. In masked texts, invalid UTF-8 bytes become the replacement character.
    """
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unmasked_span = F.when(
        F.col("start_byte") >= F.col("covered"), F.struct("covered", "start_byte")
    )
    mask_offsets = (
        _select_findings(_scan(docs), reach)
        .withColumn(
            "covered", F.coalesce(F.max("end_byte").over(preceding_window), F.lit(0))
        )
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(unmasked_span)).alias("clear"),
            F.max("end_byte").alias("tail"),
        )
    )
    mask_offsets = materialize(mask_offsets)
    masked_text = _mask_text(
        docs["text"], mask_offsets["clear"], mask_offsets["tail"], mask
    )
    columns = (
        masked_text.alias(name) if name == "text" else docs[f"`{name}`"]
        for name in docs.columns
    )
    return docs.join(
        mask_offsets, row_key(docs) == mask_offsets["row_key"], "left"
    ).select(*columns)
