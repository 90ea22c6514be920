"""Provisional daily facts, aggregated from the raw message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.functions.money import TOTALS_SCHEMA, amount_totals
from weekledger.sinks.tables import StoredTable
from weekledger.sources.feed import PAYLOAD_FIELDS, parse_messages
from weekledger.sources.tables import FACT_KEY, FACTS, FEED, Source
from weekledger.storage import cached, materialize, resolve_output_folder
from weekledger.streaming.batches import CATCH_UP, Pace, is_batch_pending

_FACTS_SCHEMA = f"{FACTS.schema_of(*FACT_KEY)}, messages bigint, {TOTALS_SCHEMA}"
_SEEN_MESSAGES_SCHEMA = "date date, message_id bigint, digest binary"
_DEDUP_KEY = ["date", "message_id", "digest"]


def stream_feed_to_facts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Aggregate the feed's increments into ``provisional_facts``, deduplicating retried messages.

    A retry has the same id and payload as the original, and therefore the same business date. However
    late it arrives, deduplication only needs that date's partition of ``counted_messages``, and a batch
    rewrites only the partitions it has messages for. Invalid rows are written to
    ``quarantine/messages`` with the rejection reason.
    """
    folder = resolve_output_folder(spark, output, "stream_feed_to_facts")
    facts_table = StoredTable(
        spark, f"{folder}/provisional_facts", _FACTS_SCHEMA, dated_by="date", days=1
    )
    seen_table = StoredTable(
        spark,
        f"{folder}/counted_messages",
        _SEEN_MESSAGES_SCHEMA,
        dated_by="date",
        days=1,
    )
    quarantine_table = StoredTable(
        spark,
        f"{folder}/quarantine/messages",
        f"{FEED.schema}, reason string",
        dated_by="received_at",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(seen_table, batch_id):
            return
        parsed = parse_messages(batch_df).selectExpr(
            "* EXCEPT (payload)",
            "unhex(sha2(payload, 256)) AS digest",
            "if(reason IS NULL, NULL, payload) AS payload",
        )
        with cached(parsed):
            if is_batch_pending(quarantine_table, batch_id):
                quarantine_table.append(
                    parsed.filter("reason IS NOT NULL").selectExpr(
                        *FEED.types, "reason"
                    ),
                    batch_id,
                )
            valid_messages = parsed.filter("reason IS NULL").selectExpr(
                "message_id", "digest", *PAYLOAD_FIELDS
            )
            seen_messages = seen_table.read(seen_table.partitions_of(valid_messages))
            new_messages = materialize(
                valid_messages.distinct().join(seen_messages, _DEDUP_KEY, "left_anti")
            )
        # Write the facts first, so a batch replayed after an interruption still treats the same messages as new.
        if is_batch_pending(facts_table, batch_id):
            affected_partitions = facts_table.partitions_of(new_messages)
            facts_table.replace(
                affected_partitions,
                _merge_messages(facts_table.read(affected_partitions), new_messages),
                batch_id,
            )
        seen_table.append(new_messages.select(_DEDUP_KEY), batch_id)

    return pace.run(pace.read(spark, source, FEED), process_batch, facts_table)


def _merge_messages(facts: DataFrame, messages: DataFrame) -> DataFrame:
    increments = messages.selectExpr(*PAYLOAD_FIELDS, "1L AS messages")
    return (
        increments.unionByName(facts)
        .groupBy(FACT_KEY)
        .agg(F.expr("sum(messages) AS messages"), *amount_totals())
    )
