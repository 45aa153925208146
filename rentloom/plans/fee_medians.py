"""Incrementally update building fee medians as labelled listings are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators.imputation import build_imputer_from_sketches
from rentloom.operators.ledger import SeenIdTracker
from rentloom.operators.lookup import Lookup
from rentloom.operators.sizing import ensure_parallelism
from rentloom.operators.sketches import MedianSketches
from rentloom.parallel import run_concurrently
from rentloom.plans.deliveries import is_skipped, parse_deliveries
from rentloom.plans.imputation import FEE_KEYS, with_building_features
from rentloom.schema import DELIVERED_LISTING_SCHEMA
from rentloom.sources import files
from rentloom.sources.csv_records import read_lines
from rentloom.sources.scratch import materialize, resolve_output_folder
from rentloom.sources.tables import Source, open_tables, create_small_df

_FEE_COLUMN = "condominium_fees"
_COUNT_COLUMNS = ("n_train", "n_delivered")
_LINE_KEY = ("file_name", "line_id")
_VERSION_PREFIX = "version-"


class FeeSummaries:
    """Fee sketches by building type, stored with the keys of the lines already processed.

    Each update writes both as a new version, which becomes visible only once it is complete.
    Interrupted updates and redelivered lines therefore never cause double counting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/fee_summaries"

    @property
    def exists(self) -> bool:
        return self._current() is not None

    def start(self, train: DataFrame) -> None:
        """Initialize the summaries from the training listings, discarding earlier deliveries."""
        buildings = with_building_features(ensure_parallelism(train, "listing_id"))
        sketch_rows = MedianSketches.of(
            buildings, _FEE_COLUMN, FEE_KEYS, count="n_train"
        ).rows
        sketches = MedianSketches(
            sketch_rows.withColumn("n_delivered", F.lit(0).cast("long")), FEE_KEYS
        )
        empty_df = create_small_df(self._spark, [], "file_name string, line_id bigint")
        self._write(sketches, SeenIdTracker.of(empty_df, *_LINE_KEY))

    def add_lines(self, lines: DataFrame) -> int:
        """Merge valid delivered lines into the sketches, and return the total number of new lines.

        Lines are identified by ``file_name`` and ``line_id``. Earlier listings are not reread.
        """
        sketches, seen_ids = self._read()
        parsed = with_building_features(
            parse_deliveries(ensure_parallelism(lines, "line_id"))
        )
        fees = F.when(~is_skipped(), F.col(_FEE_COLUMN)).alias(_FEE_COLUMN)
        new_lines = materialize(
            seen_ids.unseen(parsed.select(*_LINE_KEY, *FEE_KEYS, fees))
        )
        if n_new := new_lines.count():
            new_sketches = MedianSketches.of(
                new_lines, _FEE_COLUMN, FEE_KEYS, count="n_delivered"
            )
            self._write(sketches.merge(new_sketches), seen_ids.extended(new_lines))
        return n_new

    def add_files(self, csv_dir: str) -> int:
        """Run :meth:`add_lines` on a folder of CSV files, using line numbers as ``line_id``."""
        lines = read_lines(self._spark, csv_dir, DELIVERED_LISTING_SCHEMA)
        return self.add_lines(
            lines.withColumn("line_id", F.col("line_no").cast("long"))
        )

    def fill(self, listings: DataFrame) -> DataFrame:
        """Impute missing fees, adding ``filled_from`` and the sample counts of the median used."""
        sketches, _ = self._read()
        imputer = build_imputer_from_sketches(sketches, _FEE_COLUMN)
        imputed = imputer.apply(with_building_features(listings), "filled_from")
        group_counts = Lookup.of(sketches.medians().drop("median"), FEE_KEYS)
        overall = sketches.medians(overall=True).first() or dict.fromkeys(
            _COUNT_COLUMNS, 0
        )
        source = F.col("filled_from")
        count_exprs = {
            name: F.when(source == "group", F.col(name)).when(
                source == "overall", overall[name]
            )
            for name in _COUNT_COLUMNS
        }
        with_counts = group_counts.attach(imputed).withColumns(count_exprs)
        return with_counts.select(*listings.columns, "filled_from", *_COUNT_COLUMNS)

    def _read(self) -> tuple[MedianSketches, SeenIdTracker]:
        if (path := self._current()) is None:
            raise FileNotFoundError(f"{self._folder} holds no complete summaries")
        sketches, seen_ids = (
            self._spark.read.parquet(f"{path}/{n}") for n in ("sketches", "ledger")
        )
        return MedianSketches(sketches, FEE_KEYS), SeenIdTracker(seen_ids, *_LINE_KEY)

    def _write(self, sketches: MedianSketches, seen_ids: SeenIdTracker) -> None:
        path = files.get_next_numbered_path(self._spark, self._folder, _VERSION_PREFIX)
        run_concurrently(
            self._spark,
            lambda: sketches.rows.write.parquet(f"{path}/sketches"),
            lambda: seen_ids.rows.write.parquet(f"{path}/ledger"),
        )
        files.mark_complete(self._spark, path)

    def _current(self) -> str | None:
        return files.get_latest_complete_path(
            self._spark, self._folder, _VERSION_PREFIX
        )


def update_fee_medians(
    spark: SparkSession, data: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the deliveries into the stored fee summaries, then impute the test listings' fees.

    The training listings are read only if ``output_dir`` has no ``fee_summaries`` yet. Missing fees
    get the approximate median by elevator, concierge and garden, or else the overall median.
    """
    tables = open_tables(spark, data)
    summaries = FeeSummaries(
        spark, resolve_output_folder(spark, output_dir, "update_fee_medians")
    )
    if not summaries.exists:
        summaries.start(tables.train)
    summaries.add_lines(tables["delivery_lines"])
    imputed = summaries.fill(ensure_parallelism(tables.test, "listing_id"))
    return imputed.select("listing_id", _FEE_COLUMN, "filled_from", *_COUNT_COLUMNS)
