"""Rent premiums for amenities and contract types, controlling for other listing features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.limits import MIN_AMENITY_LISTINGS
from rentloom.plans.availability import filter_by_availability_date
from rentloom.plans.chains import save_pipeline
from rentloom.plans.features import NUMERIC_FEATURES
from rentloom.plans.training import root_rent, to_euros, filter_valid_rents
from rentloom.plans.zones import MIN_ZONE_LISTINGS
from rentloom.sources.scratch import materialize, resolve_output_folder
from rentloom.sources.tables import Source, open_tables, create_small_df, write_table
from rentloom.stages.assembling import SEPARATOR, SparseAssembler
from rentloom.stages.encoding import OutOfFoldEncoder
from rentloom.stages.filling import MeanImputer
from rentloom.stages.preparation import ListingPreparer

# Exclude zone_x_sqm: it is computed before cross-fitting, so it leaks the target.
CONTROL_FEATURES = [name for name in NUMERIC_FEATURES if name != "zone_x_sqm"]

_PREMIUMS_SCHEMA = (
    "source string, value string, n_listings long, root_effect double, premium double"
)


def build_premium_pipeline(min_listings: int, reg_param: float) -> Pipeline:
    """Build a ``root_rent`` ridge pipeline for prepared listings, with out-of-fold zone encoding."""
    return Pipeline(
        stages=[
            OutOfFoldEncoder(
                idCol="listing_id",
                inputCol="zone",
                labelCol="y",
                sizeCol="square_meters",
                outputCol="zone_encoded",
                rateCol="zone_rent_per_sqm",
                minCount=MIN_ZONE_LISTINGS,
            ),
            MeanImputer(inputCols=CONTROL_FEATURES, outputCols=CONTROL_FEATURES),
            SparseAssembler(
                numericCols=CONTROL_FEATURES,
                tokenCols=["amenities", "contract_type"],
                minCount=min_listings,
            ),
            LinearRegression(
                labelCol="root_rent",
                predictionCol="raw_score",
                regParam=reg_param,
                standardization=False,
                maxIter=500,
                tol=1e-10,
            ),
        ]
    )


def amenity_rent_premiums(
    spark: SparkSession,
    data: Source,
    output_dir: str | None = None,
    shrinkage: float = 10.0,
) -> DataFrame:
    """Estimate the rent premium in euros of each amenity and contract type, all else being equal.

    A simple difference in means would be confounded by size and zone, so all effects are fitted
    jointly. ``root_effect`` is the coefficient on square-root rent, and ``premium`` is that effect
    in euros at the mean square-root rent. Each coefficient is shrunk towards 0 as if ``shrinkage``
    additional listings had shown no effect. The estimates are associations, not causal effects.

    Writes the ``premiums`` table and a ``chain-N`` pipeline model that scores raw listings. The
    result is empty if there are no valid rents.
    """
    folder = resolve_output_folder(spark, output_dir, "amenity_rent_premiums")
    tables = open_tables(spark, data)
    min_listings = MIN_AMENITY_LISTINGS.of(spark)
    train = filter_valid_rents(filter_by_availability_date(tables.train)).withColumn(
        "root_rent", root_rent()
    )
    n, mean, stddev = train.agg(
        F.count("*"), F.avg("root_rent"), F.stddev_pop("root_rent")
    ).first()
    if n == 0:
        return write_table(
            create_small_df(spark, [], _PREMIUMS_SCHEMA), f"{folder}/premiums"
        )

    preparer = ListingPreparer(tables["gazetteer"], minAmenityListings=min_listings)
    preparer, prepared = preparer.fit_transform(
        train, ["listing_id", "y", "root_rent", "zone"]
    )
    prepared = materialize(prepared)
    # MLlib averages the squared errors and divides regParam by the label's standard deviation.
    stages = (
        build_premium_pipeline(min_listings, shrinkage * stddev / n)
        .fit(prepared)
        .stages
    )
    save_pipeline(spark, PipelineModel([preparer, *stages]), folder)

    *_, assembler, ridge = stages
    indexed_coefficients = list(enumerate(ridge.coefficients.toArray().tolist()))
    effects = create_small_df(
        spark, indexed_coefficients, "position int, root_effect double"
    )
    indicators = assembler.dictionary.entries.rows.filter(
        F.col("position") >= len(CONTROL_FEATURES)
    )
    name_parts = F.split("feature", SEPARATOR, 2)
    premiums = indicators.join(effects, "position").select(
        name_parts[0].alias("source"),
        name_parts[1].alias("value"),
        F.col("n_rows").alias("n_listings"),
        "root_effect",
        (to_euros(mean + F.col("root_effect")) - mean**2).alias("premium"),
    )
    return write_table(premiums, f"{folder}/premiums")
