"""Streaming job that consumes the listing topic and publishes to the two loaders' input topics."""

from pyspark.sql import DataFrame

from bargain_radar.operators import records
from bargain_radar.operators.market import (
    select_cleaning_columns,
    build_market_listings,
)
from bargain_radar.rules import DEFAULT_RULES, Rules
from bargain_radar.schemas import STASH_LOCATION_COLUMNS
from bargain_radar.session import run_in_parallel
from bargain_radar.sources.scratch import materialize
from bargain_radar.sources.topics import Topic
from bargain_radar.streaming.job import StreamJob
from bargain_radar.streaming.repeats import SeenOfferState, for_each_record_batch
from bargain_radar.streaming.running import (
    create_enrichment_aggregator,
    create_price_aggregator,
)


def analyze_listings(
    job: StreamJob,
    listing_records: DataFrame,
    enriched_topic: Topic,
    stats_topic: Topic,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Enrich and publish each new offer, and publish priced offers with per-name statistics.

    Fields that the job does not read pass through to both topics. Invalid records are quarantined.
    Redelivered records need no special handling because offer deduplication already drops them.
    """
    dedup_state = SeenOfferState(job, rules)
    enrichment_aggregator = create_enrichment_aggregator(job, rules)
    price_aggregator = create_price_aggregator(job, rules)

    def process_batch(decoded_df: DataFrame, batch_id: str) -> None:
        def publish_enriched(enriched_df: DataFrame) -> None:
            enriched_topic.append(records.enriched_records(enriched_df), batch_id)

        def publish_stats(stats_df: DataFrame) -> None:
            stats_topic.append(records.stats_records(stats_df), batch_id)

        listings_df = select_cleaning_columns(
            records.records_to_listings(decoded_df),
            *STASH_LOCATION_COLUMNS,
            "msg_value"
        )
        with dedup_state.dedup(batch_id) as dedup:
            market_df = materialize(build_market_listings(listings_df, rules, dedup))
        run_in_parallel(
            lambda: enrichment_aggregator.process(
                market_df, batch_id, publish_enriched
            ),
            lambda: price_aggregator.process(
                market_df.filter("is_priced"), batch_id, publish_stats
            ),
        )

    for_each_record_batch(
        job, "listing_records", records.decode_listings(listing_records), process_batch
    )
