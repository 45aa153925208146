"""Pipeline stage that transforms raw listings into compact features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.numeric import finite_or_null
from rentloom.limits import MIN_AMENITY_LISTINGS
from rentloom.operators.fitted import load_fitted, save_fitted
from rentloom.operators.geocoding import build_place_lookup
from rentloom.operators.lookup import Lookup
from rentloom.operators.sizing import ensure_parallelism
from rentloom.plans.features import COMPACT_COLUMNS
from rentloom.plans.locations import zone_distances
from rentloom.plans.preprocessor import Preprocessor, parse_adverts, parse_and_store
from rentloom.schema import LISTING_SCHEMA
from rentloom.sources.tables import conform_to_schema
from rentloom.stages.base import HasIdCol, Stage, param


class _PreparerBase(Stage, HasIdCol, HasLabelCol):
    minAmenityListings = param(
        "minAmenityListings",
        TypeConverters.toInt,
        "training listings that an amenity needs",
    )
    defaults = {
        "idCol": "listing_id",
        "labelCol": "y",
        "minAmenityListings": MIN_AMENITY_LISTINGS.default,
    }

    places: Lookup | None = None

    def save_state(self, spark: SparkSession, path: str) -> None:
        save_fitted(spark, self.places, f"{path}/places")

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.places = load_fitted(spark, f"{path}/places", Lookup)


class ListingPreparer(_PreparerBase, Estimator):
    """Fits the imputers, zone encodings and vocabularies on all input listings."""

    def __init__(self, gazetteer: DataFrame | None = None, **kwargs: Any):
        super().__init__(**kwargs)
        if gazetteer is not None:
            self.places = build_place_lookup(conform_to_schema(gazetteer, "gazetteer"))

    def fit_transform(
        self, dataset: DataFrame, keep_cols: Sequence[str]
    ) -> tuple[ListingPreparerModel, DataFrame]:
        """Return the fitted model and a DataFrame of ``keep_cols`` and features for ``dataset``.

        Parses each listing once, whereas ``fit`` followed by ``transform`` parses it twice.
        """
        passthrough = F.struct(*keep_cols).dropFields(*COMPACT_COLUMNS).alias("_others")
        parsed = parse_and_store(
            self._adverts(dataset.select("*", passthrough), "_others")
        )
        model = self._fit_parsed(parsed)
        distances = zone_distances(parsed, self.places)
        prepared = model.state.apply(
            parsed, distances, ["listing_id"], keep=["_others"]
        )
        return model, prepared.select("_others.*", *COMPACT_COLUMNS)

    def _fit(self, dataset: DataFrame) -> ListingPreparerModel:
        return self._fit_parsed(
            parse_and_store(self._adverts(dataset), only_to_fit=True)
        )

    def _adverts(self, dataset: DataFrame, *extra_cols: str) -> DataFrame:
        if self.places is None:
            raise ValueError("a ListingPreparer needs a gazetteer")
        rent = finite_or_null(F.col(self.getLabelCol()).cast("double")).alias("y")
        key = F.col(self.getOrDefault(self.idCol)).alias("listing_id")
        return conform_to_schema(dataset, "the training data", LISTING_SCHEMA).select(
            key, rent, *LISTING_SCHEMA.names, *extra_cols
        )

    def _fit_parsed(self, parsed: DataFrame) -> ListingPreparerModel:
        min_listings = self.getOrDefault(self.minAmenityListings)
        state = Preprocessor.fit(parsed, min_amenity_listings=min_listings)
        return self._copyValues(ListingPreparerModel(state, self.places))


class ListingPreparerModel(_PreparerBase, Model):
    """Adds or overwrites the compact feature columns, preserving all rows.

    Each row is transformed as at inference time: its features depend only on the listing and the
    fitted state, never on its rent or on other rows. The gazetteer is saved with the model.
    """

    def __init__(
        self,
        state: Preprocessor | None = None,
        places: Lookup | None = None,
        **kwargs: Any,
    ):
        super().__init__(**kwargs)
        self.state, self.places = state, places

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough = F.struct("*").dropFields(*COMPACT_COLUMNS).alias("_others")
        key = F.col(self.getOrDefault(self.idCol)).alias("_id")
        listings = conform_to_schema(
            dataset.select("*", passthrough), "the data", LISTING_SCHEMA
        )
        listings = listings.select(key, "_others", *LISTING_SCHEMA.names)
        distances = zone_distances(listings, self.places)
        parsed = parse_adverts(ensure_parallelism(listings, "_id"))
        prepared = self.state.apply(parsed, distances, ["_id"], keep=["_others"])
        return prepared.select("_others.*", *COMPACT_COLUMNS)

    def save_state(self, spark: SparkSession, path: str) -> None:
        super().save_state(spark, path)
        self.state.save(spark, f"{path}/state")

    def load_state(self, spark: SparkSession, path: str) -> None:
        super().load_state(spark, path)
        self.state = Preprocessor.load(spark, f"{path}/state")
