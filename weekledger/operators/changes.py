"""Deduplicate change records and apply them as upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.functions.money import AMOUNT_COLUMNS
from weekledger.operators.joins import lookup_join
from weekledger.sources.tables import FACT_KEY

CORRECTION_COLUMNS = (
    *FACT_KEY,
    "changed_at",
    "change_id",
    "change_type",
    *AMOUNT_COLUMNS,
)

# The reason a correction is rejected, or null if it is valid.
CORRECTION_REJECT_REASON = """
    CASE WHEN date IS NULL OR customer_id IS NULL OR campaign_id IS NULL THEN 'incomplete_key'
         WHEN change_type IS NULL OR change_type NOT IN ('upsert', 'delete') THEN 'unknown_change_type'
    END
"""


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Unlike a ranking window, an aggregate discards most older versions before the shuffle, so a key
    with very many versions does not cause skew.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = F.expr(f"max(struct({', '.join([*order_by, *value_columns])})) AS latest")
    return df.groupBy(*keys).agg(latest).selectExpr(*keys, "latest.*")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each fact key."""
    valid_corrections = corrections.filter(f"({CORRECTION_REJECT_REASON}) IS NULL")
    return get_latest_per_key(
        valid_corrections.selectExpr(*CORRECTION_COLUMNS),
        FACT_KEY,
        ["changed_at", "change_id"],
    )


def get_superseding_corrections(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming corrections that have a new key or supersede an existing one, attached as ``former``."""
    existing_versions = existing.selectExpr(
        *FACT_KEY,
        f"struct(changed_at, change_id, change_type, {', '.join(AMOUNT_COLUMNS)}) AS former",
    )
    return incoming.join(existing_versions, FACT_KEY, "left").filter(
        "former IS NULL OR (changed_at, change_id) > (former.changed_at, former.change_id)"
    )


def apply_corrections(facts: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Drop every fact whose key has a correction, and insert a fact for each upsert.

    An inserted fact carries the correction's ``change_id``, and its ``changed_at`` as ``loaded_at``.
    """
    unchanged_facts = lookup_join(
        facts, latest_corrections.select(FACT_KEY), FACT_KEY, "left_anti"
    )
    upserts = latest_corrections.filter("change_type = 'upsert'")
    upserted_facts = upserts.selectExpr(
        *FACT_KEY, *AMOUNT_COLUMNS, "changed_at AS loaded_at", "change_id"
    )
    return unchanged_facts.unionByName(upserted_facts, allowMissingColumns=True)


def get_daily_segment_changes(changes: DataFrame) -> DataFrame:
    """Return the last recorded segment change for each customer and effective date."""
    dated_changes = changes.filter("effective_date IS NOT NULL")
    return get_latest_per_key(
        dated_changes, ["customer_id", "effective_date"], ["recorded_at", "change_id"]
    )
