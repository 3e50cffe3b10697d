"""Streaming loads into the price store that keep the earliest record for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import to_month_start
from larder.operators import rate_loading
from larder.operators.product_loading import PRODUCT_KEY
from larder.operators.quality import with_validation_errors
from larder.operators.rate_loading import DEFAULT_PERIOD, RATE_KEY, DateRange
from larder.session import run_concurrently
from larder.sources import schemas
from larder.sources.store import create_store
from larder.sources.table import NumberedTable, Table
from larder.streaming.job import StreamJob
from larder.toolkit import filesystem
from larder.toolkit.relational import (
    first_per_key,
    add_row_numbers,
    repartition_for_parsing,
)
from larder.toolkit.scratch import materialize

_ARRIVAL_COLUMNS = ["landed_at", "record_id"]
_NO_PRODUCT_ID = -(2**63)


class ProductLoad(StreamJob):
    """Inserts products from incoming feed records and quarantines invalid ones in ``set_aside``.

    Spark's keyed state tracks the earliest record for each product key, so micro-batches need no
    lookup in the price store. Products from other loads are seeded into the state once, as
    "claims". Each batch records a high-water mark of the product ids covered by the state and
    reads only the rows above it, normally none. The full table is searched only for keys whose
    existing row is superseded by a late record.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, store_location: str):
        super().__init__(spark, location)
        self.store = create_store(spark, store_location)
        self.products = self.store.products.widened(
            "landed_at timestamp_ntz, record_id bigint"
        )
        self.locations.append(self.products.location)
        self._claimed_up_to = _NO_PRODUCT_ID
        rejected_schema = f"{schemas.FEED_RECORDS}, fault string, month date"
        self.set_aside = Table(
            spark,
            f"{location}/set_aside",
            rejected_schema,
            partition_by="month",
            sort_by=["shop_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        validated_df = with_validation_errors(
            stream_df, self.store.categories.read(), F.col("price").isNotNull()
        )
        columns = [name for name in self.products.schema.names if name != "product_id"]
        offers_df = validated_df.filter("fault IS NULL").select(columns)
        candidates_df = offers_df.unionByName(
            self._claims(), allowMissingColumns=True
        ).withColumns(
            {
                "is_offer": F.col("product_id").isNull(),
                "batch_time": F.current_timestamp(),
            }
        )
        # Nulls sort first, so rows from other loads take precedence. An original record also sorts
        # before its duplicates.
        sort_key = F.struct(
            *_ARRIVAL_COLUMNS,
            "is_offer",
            "batch_time",
            "category_id",
            *schemas.OFFER_DETAILS,
        )
        state_df = candidates_df.groupBy(*PRODUCT_KEY).agg(
            F.min(sort_key).alias("first"),
            F.max("product_id").alias("claim"),
            F.expr("min(batch_time) != max(batch_time) AS met_before"),
        )
        wins_expr = "first.is_offer AND first.batch_time = current_timestamp() AS wins"
        updates_df = state_df.selectExpr(
            *PRODUCT_KEY, "first.*", "claim", "met_before", wins_expr
        )
        return updates_df.unionByName(
            validated_df.filter("fault IS NOT NULL"), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.keep(batch_df)
        invalid_df = batch_df.filter("fault IS NOT NULL").withColumn(
            "month", to_month_start("landed_at")
        )
        run_concurrently(
            self.spark,
            lambda: self._insert(batch_df, batch_id),
            lambda: self.set_aside.append_missing(invalid_df, ["record_id"]),
        )

    def result(self) -> DataFrame:
        """Return the products inserted by the stream, each with a reference to its feed record."""
        return self.products.read().filter("record_id IS NOT NULL")

    def _claims(self) -> DataFrame:
        """Return a stream of the stored products that are not yet in the streaming state."""
        self._claimed_up_to = max(map(self._last_seen, (0, 1)))
        schema = self._send_claims().schema
        # Use a glob, which is allowed to match nothing yet; a literal path would have to exist.
        return self.spark.readStream.schema(schema).parquet(
            f"{self.checkpoint}/{{claims}}"
        )

    def _send_claims(self) -> DataFrame:
        pending_df = self.products.read().filter(
            F.col("product_id") > self._claimed_up_to
        )
        claims_df = pending_df.select(*PRODUCT_KEY, *_ARRIVAL_COLUMNS, "product_id")
        if (max_id := claims_df.agg(F.max("product_id")).first()[0]) is not None:
            claims_df.write.parquet(f"{self.checkpoint}/claims", mode="append")
            self._claimed_up_to = max_id
        return claims_df

    def _insert(self, batch_df: DataFrame, batch_id: int) -> None:
        supersedes_existing = F.expr("wins AND (met_before OR claim IS NOT NULL)")
        max_claim_id, num_superseded = batch_df.agg(
            F.max("claim"), F.count_if(supersedes_existing)
        ).first()
        high_water_mark = max(
            self._last_seen(batch_id - 1),
            _NO_PRODUCT_ID if max_claim_id is None else max_claim_id,
        )
        existing_df = unseen_df = self.products.read().filter(
            F.col("product_id") > high_water_mark
        )
        if num_superseded:
            superseded_df = self.products.read(
                among=batch_df.filter(supersedes_existing).select(PRODUCT_KEY)
            )
            existing_df = unseen_df.unionByName(superseded_df)
        (max_unseen_id,) = unseen_df.agg(F.max("product_id")).first()
        max_id = max(high_water_mark, max_unseen_id or 0)
        offers_df = batch_df.filter("wins")
        max_id = upsert_earliest(
            self.products, offers_df, PRODUCT_KEY, _ARRIVAL_COLUMNS, existing_df, max_id
        )
        if max_unseen_id is None:
            high_water_mark = self._claimed_up_to = max_id
        else:
            self._send_claims()
        # If this batch is a replay, the high-water mark from its first attempt is valid again.
        high_water_mark = max(high_water_mark, self._last_seen(batch_id))
        filesystem.write_int(self.spark, self._note(batch_id), high_water_mark)

    def _last_seen(self, batch_id: int) -> int:
        """Return the id up to which the state covers all stored products once the batch commits."""
        high_water_mark = filesystem.read_int(self.spark, self._note(batch_id))
        return _NO_PRODUCT_ID if high_water_mark is None else high_water_mark

    def _note(self, batch_id: int) -> str:
        return f"{self.checkpoint}/last_seen_{batch_id % 2}"


class RateLoad(StreamJob):
    """Inserts rates from incoming payloads and records rejected payloads in ``set_aside``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        store_location: str,
        period: DateRange = DEFAULT_PERIOD,
    ):
        super().__init__(spark, location)
        self.period = period
        lineage_schema = "fetched_at timestamp_ntz, payload_id bigint, entry_pos int"
        self.rates = create_store(spark, store_location).rates.widened(lineage_schema)
        self.locations.append(self.rates.location)
        rejected_schema = "payload_id bigint, series_id bigint, outcome string"
        self.set_aside = Table(
            spark, f"{location}/set_aside", rejected_schema, sort_by=["series_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = self.keep(
            rate_loading.parse_payloads(repartition_for_parsing(batch_df))
        )
        self.set_aside.append_missing(
            parsed_df.filter("outcome != 'loaded'"), ["payload_id"]
        )
        valid_rates_df = rate_loading.get_valid_rates(parsed_df, self.period)
        upsert_earliest(self.rates, valid_rates_df, RATE_KEY, rate_loading.ARRIVAL)

    def result(self) -> DataFrame:
        """Return all stored rates; ``payload_id`` is null for those not inserted by the stream."""
        payload_id_expr = "if(fetched_at IS NULL, NULL, payload_id) AS payload_id"
        return self.rates.read().selectExpr(*RATE_KEY, "rate_pct", payload_id_expr)


def upsert_earliest(
    table: NumberedTable,
    df: DataFrame,
    key_cols: Sequence[str],
    arrival_cols: Sequence[str],
    existing_df: DataFrame | None = None,
    max_id: int | None = None,
) -> int:
    """Upsert the earliest row per key by ``arrival_cols``, regardless of which batch contains it.

    Streamed rows are stored with their ``arrival_cols``, which are hidden from other readers of
    the table and are null in rows from other loads. Rows from other loads are never updated. If
    files are read out of order, a streamed row can be superseded by an earlier record. It is then
    corrected and keeps its id.

    The keys are looked up in the table unless ``existing_df`` supplies every row that could match
    them. Likewise, the highest id is read from the table unless ``max_id`` is given. Returns the
    highest id after the insert.
    """
    arrival_order = F.struct(*arrival_cols)
    id_column = table.id_column
    earliest_df = materialize(first_per_key(df, key_cols, arrival_cols), table.spark)
    # Nulls sort first, so rows from other loads always take precedence.
    earliest_existing = F.min(
        F.struct(arrival_order.alias("turn"), F.col(id_column).alias("id"))
    ).alias("holder")
    existing_df = (
        table.read(among=earliest_df.select(*key_cols))
        if existing_df is None
        else existing_df
    )
    existing_by_key_df = existing_df.groupBy(*key_cols).agg(earliest_existing)
    candidates_df = earliest_df.join(existing_by_key_df, list(key_cols), "left")
    upserts_df = candidates_df.filter(
        F.col("holder").isNull() | (arrival_order < F.col("holder.turn"))
    )
    max_id = table.highest_id() if max_id is None else max_id
    upserts_df = add_row_numbers(upserts_df, arrival_cols, id_column, after=max_id)

    new_id = F.when(F.col("holder").isNull(), F.col(id_column))
    max_new_id, num_superseded = upserts_df.agg(
        F.max(new_id), F.count("holder")
    ).first()
    if num_superseded:
        corrections_df = upserts_df.filter("holder IS NOT NULL").withColumn(
            id_column, F.col("holder.id")
        )
        table.corrections.upsert(corrections_df)
    if max_new_id is None:
        return max_id
    table.append(upserts_df.filter("holder IS NULL"))
    return max_new_id
