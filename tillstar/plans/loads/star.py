"""Lenient, strict and incremental loads from staging into the star schema.

A sale is identified by its feed and ``load_seq``. Each staging table that restarts ``load_seq``
needs its own feed name; reusing a name fails the load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from tillstar.errors import BadInputError
from tillstar.functions.records import SALE_HASH, strict_validation_errors, cast_records
from tillstar.model.record import BIGINT, TEXT
from tillstar.model.star import (
    DIGEST,
    DIMENSIONS,
    FACTS,
    FEED,
    FINISHED_LOADS,
    POSITION,
    RAW_FIELDS,
    STAGING,
    STAR_TABLES,
    WITHDRAWALS,
)
from tillstar.model.table import Table
from tillstar.operators.appending import FeedAppender, PositionRange
from tillstar.operators.joins import lookup
from tillstar.operators.members import insert_members
from tillstar.operators.sizing import repartition_small_table
from tillstar.operators.star_loader import StarLoader, facts_with
from tillstar.plans.quality.star_audits import count_rows
from tillstar.runtime import (
    checkpoint,
    run_concurrently,
    scratch_folder,
    materialize_to_parquet,
)
from tillstar.sources.locations import Location, open_target, open_warehouse
from tillstar.sources.warehouse import Warehouse

STAGING_FEED = "staging"

STAGING_QUARANTINE = Table(
    "staging_quarantine",
    {FEED: TEXT, "load_seq": BIGINT, "source_file": TEXT, "problems": TEXT}
    | RAW_FIELDS
    | {DIGEST: BIGINT},
    optional=(DIGEST,),
)

_SALE_KEY_EXPRESSIONS = (f"{POSITION} AS load_seq", "buyer_id", "agent_id", "item_id")
_MEASURES = ("quantity_sold", "total_amount")
_MEMBER_LABELS = (
    "buyer_email",
    "agent_email",
    "item_name",
    "vendor_name",
    "vendor_city",
    "outlet_name",
    "outlet_city",
    "full_date",
)


def read_staging(spark: SparkSession, source: Location) -> DataFrame:
    """Read the staging table after validating that it has its declared columns."""
    warehouse = open_warehouse(spark, source)
    warehouse.require(STAGING)
    return warehouse.read(STAGING)


def load_star(staging: DataFrame, star: Warehouse, feed: str = STAGING_FEED) -> None:
    """Load staging rows into the star schema, creating any missing tables.

    Unparseable numbers and dates become null. All rows populate the dimensions, and every row
    with a buyer becomes a fact. The load is idempotent and skips withdrawn files.
    """
    position_range, _ = run_concurrently(
        star.spark,
        [
            lambda: PositionRange.of(staging, "load_seq"),
            lambda: star.create(*STAR_TABLES),
        ],
    )
    records = cast_records(exclude_withdrawn_files(staging, star, feed))
    loader = StarLoader(star, feed)
    loader.check(records, position_range)
    loader.load(records, records.filter("buyer_id IS NOT NULL"), position_range)


def exclude_withdrawn_files(
    staging: DataFrame, star: Warehouse, feed: str
) -> DataFrame:
    """Filter out staging rows whose files were rolled back from this star schema."""
    if not star.exists(WITHDRAWALS):
        return staging
    withdrawn_files = (
        star.read(WITHDRAWALS).filter(col(FEED) == feed).select("source_file")
    )
    return lookup(
        staging, withdrawn_files, ["source_file"], spread_by="load_seq", how="left_anti"
    )


def load_new_rows(
    staging: DataFrame, star: Warehouse, feed: str = STAGING_FEED
) -> None:
    """Run ``load_star`` incrementally, on only the rows appended to staging since the last load.

    ``finished_loads`` stores the feed's ``load_seq`` high-water mark, the row count up to it and
    the last row's digest. If staging no longer matches these, the whole table is reprocessed.
    """
    last_load = None
    if star.exists(FINISHED_LOADS):
        loads = star.read(FINISHED_LOADS).filter(col(FEED) == feed)
        last_load = loads.orderBy(desc("last_position"), desc("row_count")).first()
    is_loaded = col("load_seq") <= last_load.last_position if last_load else lit(False)
    max_seq, row_count, loaded_count = staging.agg(
        F.max("load_seq"), count("*"), count_if(is_loaded)
    ).first()
    if (
        last_load
        and loaded_count == last_load.row_count
        and _last_digest_matches(staging, last_load)
    ):
        if row_count == loaded_count:
            return
        staging = staging.filter(~is_loaded)
    load_star(staging, star, feed)
    if row_count:
        load_entry = FINISHED_LOADS.row(
            star.spark, feed, max_seq, row_count, _digest_at(staging, max_seq)
        )
        star.append(FINISHED_LOADS, load_entry)


def _last_digest_matches(staging: DataFrame, last_load: Row) -> bool:
    return _digest_at(staging, last_load.last_position) == last_load[DIGEST]


def _digest_at(staging: DataFrame, load_seq: int) -> int | None:
    return (
        staging.filter(col("load_seq") == load_seq)
        .selectExpr(f"max({SALE_HASH})")
        .first()[0]
    )


def load_star_strictly(
    staging: DataFrame, star: Warehouse, feed: str = STAGING_FEED, abort: bool = False
) -> None:
    """Load only the rows that pass type, range and length validation on every field.

    Invalid rows are written unchanged to ``staging_quarantine`` with their validation errors.
    With ``abort``, any invalid row fails the load before anything is written.
    """
    with scratch_folder(star.spark, "strict-load") as scratch_dir:
        rows = repartition_small_table(staging, "load_seq")
        # Wrapping the checks in explode() stops Spark inlining them in the filter, so they run once.
        validated = rows.selectExpr(
            "load_seq", f"explode(array({strict_validation_errors()})) AS problems"
        )
        errors = materialize_to_parquet(scratch_dir, validated.filter("problems != ''"))
        if abort and (first_error := errors.orderBy("load_seq").first()):
            raise BadInputError(
                f"staging row {first_error.load_seq} has bad values: {first_error.problems}"
            )

        with_digest = staging.selectExpr(
            "*", f"load_seq AS {POSITION}", f"{SALE_HASH} AS {DIGEST}"
        )
        position_range, _ = run_concurrently(
            star.spark,
            [
                lambda: PositionRange.of(staging, "load_seq"),
                lambda: star.create(STAGING_QUARANTINE, *STAR_TABLES),
            ],
        )
        quarantine = FeedAppender(star, STAGING_QUARANTINE, feed, "load_seq")
        loader = StarLoader(star, feed)
        for writer in (quarantine, loader):
            writer.check(with_digest, position_range)

        valid_rows = cast_records(
            exclude_withdrawn_files(staging, star, feed).join(
                errors, "load_seq", "anti"
            )
        )
        run_concurrently(
            star.spark,
            [
                lambda: quarantine.append(
                    with_digest.join(errors, "load_seq"), position_range
                ),
                lambda: loader.load(
                    valid_rows,
                    valid_rows.filter("buyer_id IS NOT NULL"),
                    position_range,
                ),
            ],
        )


def star_batch_load(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: str = STAGING_FEED,
) -> DataFrame:
    """Load staging with lenient casting and return the feed's facts with their dimension keys."""
    star = open_target(spark, target, "star")
    load_star(read_staging(spark, source), star, feed)
    facts = star.read(FACTS).filter(col(FEED) == feed)
    return facts.selectExpr(
        *_SALE_KEY_EXPRESSIONS, "outlet_id", "calendar_id", *_MEASURES
    )


def snowflake_strict_load(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    feed: str = STAGING_FEED,
    abort: bool = False,
) -> DataFrame:
    """Load staging with strict validation and return the feed's facts joined to the dimensions."""
    star = open_target(spark, target, "snowflake")
    load_star_strictly(read_staging(spark, source), star, feed, abort)
    facts = facts_with(star, _MEMBER_LABELS).filter(col(FEED) == feed)
    return facts.selectExpr(*_SALE_KEY_EXPRESSIONS, *_MEASURES, *_MEMBER_LABELS)


def star_incremental_load(
    spark: SparkSession,
    delivery: Location,
    target: Location | None = None,
    stored: Location | None = None,
    feed: str = STAGING_FEED,
) -> DataFrame:
    """Dry-run a delivery on a copy of the star schema and report the rows added to each table.

    The dry run also simulates failure recovery: the first run stops between dimensions and facts,
    and a second completes the load. The existing star schema is read from ``stored``, which
    defaults to ``delivery``. To apply the load to the original, call ``load_star`` on it.
    """
    existing_star = open_warehouse(spark, stored or delivery)
    star = open_target(spark, target, "incremental")
    staging, counts_before, _ = run_concurrently(
        spark,
        [
            lambda: read_staging(spark, delivery),
            lambda: checkpoint(count_rows(existing_star, "rows_before")),
            lambda: star.copy_from(existing_star, *STAR_TABLES),
        ],
    )

    records = cast_records(exclude_withdrawn_files(staging, star, feed))
    StarLoader(star, feed).check(records, PositionRange.of(staging, "load_seq"))
    insert_members(records, star, DIMENSIONS, feed)
    load_star(staging, star, feed)

    return counts_before.join(count_rows(star, "rows_after"), "table_name").selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )
