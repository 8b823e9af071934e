"""The parcel extract and the relational jobs around it.

The extract holds every geolocated parcel with the prediction rows of its
latest sale date and the descriptions of its seven codes.  It is the input of
the profiling and preparation jobs.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe import __version__, config, schemas
from parcelframe.operators import joins, profile
from parcelframe.operators.small import broadcast_if_small
from parcelframe.plans.extract_sql import EXTRACT_LISTED_SQL
from parcelframe.session import file_fingerprint, job_path
from parcelframe.sources import versioned
from parcelframe.sources.tables import Sources, read_source, read_sources

# ---------------------------------------------------------------------------
# Building blocks


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Each parcel's prediction rows at its latest non-NULL sale date, ties kept."""
    return joins.latest_per_key(predictions, "parcelid", "transactiondate")


def build_extract(src: Sources, sales: bool = True) -> DataFrame:
    """The full extract table (``schemas.EXTRACT`` columns, in that order).

    With ``sales`` false, only the parcel side: geolocated parcels with their
    descriptions, before any prediction is attached.
    """
    geo = joins.filter_not_null(src.parcels, ["latitude", "longitude"])
    if sales:
        latest = latest_predictions(src.predictions.select("parcelid", "logerror", "transactiondate"))
        # Hashing the narrow sales spares sorting the wide parcels, which would spill.
        geo = geo.join(latest.hint("shuffle_hash"), "parcelid", "inner")
    described = joins.join_lookups(
        geo, [(src.lookups[t], code, desc) for t, code, desc in schemas.LOOKUPS])
    if not sales:
        return described.select(*[c for c in schemas.EXTRACT.fieldNames()
                                  if c not in ("logerror", "transactiondate")])
    return described.select(*schemas.EXTRACT.fieldNames())


def extract_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract as a lazy plan over the sources (NaN read as NULL)."""
    return build_extract(read_sources(spark, source_dir, nan_as_null=True))


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Hash of the package's Python sources."""
    root = pathlib.Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(str(path.relative_to(root)).encode("utf-8"))
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def source_key(spark: SparkSession, source_dir: str, data: bool = True) -> str:
    """Folder name for outputs derived from one source folder.

    It fingerprints the folder path and the library version and source code,
    and with ``data`` also the name, size and modification time of every
    source table, so a saved table is only reused while the code that built
    it, and its inputs, are unchanged.
    """
    parts = [source_dir.rstrip("/"), __version__, code_fingerprint()]
    if data:
        for name in schemas.SOURCE_SCHEMAS:
            parts.append(f"{name}:{file_fingerprint(spark, f'{source_dir}/{name}.parquet')}")
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def write_extract(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """Save the extract as a new version below ``root`` and read it back."""
    path = versioned.write_version(extract, root)
    return spark.read.schema(schemas.EXTRACT).parquet(path)


def listed(extract: DataFrame) -> DataFrame:
    return extract.select(*schemas.EXTRACT_LISTED)


# ---------------------------------------------------------------------------
# Jobs


def acquire_parcel_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the extract, write it as the extract table and return its listed columns."""
    root = job_path(spark, "extract", source_key(spark, source_dir))
    return listed(write_extract(spark, extract_frame(spark, source_dir), root))


def cached_extract(spark: SparkSession, source_dir: str, root: str | None = None,
                   refresh: bool = False) -> DataFrame:
    """The full extract from its newest complete saved copy, built and saved on a miss.

    A copy counts only when its write committed; a folder left by a stopped
    run is ignored.  The copy never expires: a hit touches no source table,
    even when the sources changed or are gone.  ``refresh`` builds and saves a
    new copy, which replaces the old one for every later reader.
    """
    root = root or job_path(spark, "extract-cache", source_key(spark, source_dir, data=False))
    hit = None if refresh else versioned.read_latest(spark, root, schemas.EXTRACT)
    if hit is not None:
        return hit
    return write_extract(spark, extract_frame(spark, source_dir), root)


def current_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full extract of the sources as they are now.

    The saved copy is keyed by the sources' fingerprint, so jobs share one build and a
    changed source leads to a new one.
    """
    return cached_extract(spark, source_dir, job_path(spark, "extract", source_key(spark, source_dir)))


def cached_parcel_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed columns of the cached extract."""
    return listed(cached_extract(spark, source_dir))


def geolocated_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parcels rows, unchanged, whose latitude and longitude are both present."""
    return joins.filter_not_null(read_source(spark, source_dir, "parcels"), ["latitude", "longitude"])


def single_family_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parcels rows, unchanged, with one of the single-family land-use codes."""
    parcels = read_source(spark, source_dir, "parcels")
    return parcels.where(F.col("propertylandusetypeid").isin(*config.SINGLE_FAMILY_LAND_USE))


def latest_prediction_per_parcel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prediction rows at their parcel's latest sale date, all ties kept."""
    return latest_predictions(read_source(spark, source_dir, "predictions"))


def latest_transaction_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest non-NULL sale date per parcel."""
    return joins.group_max(read_source(spark, source_dir, "predictions"),
                           "parcelid", "transactiondate", "latest_date")


def parcels_with_latest_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join of parcels with their latest-dated prediction rows."""
    parcels = read_source(spark, source_dir, "parcels").select("id", "parcelid", "taxvaluedollarcnt")
    sales = latest_predictions(read_source(spark, source_dir, "predictions")
                               .select("parcelid", "logerror", "transactiondate"))
    return (parcels.join(sales, "parcelid", "inner")
            .select("id", "parcelid", "logerror", "transactiondate", "taxvaluedollarcnt"))


def describe_parcel_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parcel with its seven codes and their descriptions."""
    src = read_sources(spark, source_dir, nan_as_null=False)
    base = src.parcels.select("id", "parcelid", *schemas.LOOKUP_CODES)
    out = joins.join_lookups(base, [(src.lookups[t], c, d) for t, c, d in schemas.LOOKUPS])
    return out.select("id", "parcelid", *schemas.LOOKUP_CODES, *schemas.LOOKUP_DESCRIPTIONS)


def parcels_missing_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parcels without a city, with their zip and census block, for review."""
    parcels = read_source(spark, source_dir, "parcels")
    return (parcels.where(F.col("regionidcity").isNull())
            .select("id", "parcelid", "regionidzip", "censustractandblock"))


def exclude_zip(spark: SparkSession, source_dir: str, zip_code: int = 74417) -> DataFrame:
    """Parcels outside one zip; a missing zip counts as outside."""
    parcels = read_source(spark, source_dir, "parcels")
    return (parcels.where(~F.col("regionidzip").eqNullSafe(F.lit(zip_code)))
            .select("id", "parcelid", "regionidzip"))


def zips_with_missing_city_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parcels whose zip holds a parcel without a city; NULL zip matches NULL zip."""
    parcels = read_source(spark, source_dir, "parcels").select(
        "id", "parcelid", "regionidzip", "regionidcity")
    no_city = parcels.where(F.col("regionidcity").isNull())
    return joins.join_semi_null_safe(parcels, no_city, "regionidzip", "regionidzip")


def city_mode_per_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent city of each zip, ties to the smallest city id."""
    parcels = read_source(spark, source_dir, "parcels")
    return profile.group_mode(parcels, "regionidzip", "regionidcity", key_name="zips",
                              mode_name="most_regionid").select(
        "zips", "most_regionid", "num_rows", "tied")


def attach_city_mode_suffixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each parcel left-joined to its zip's most frequent city, clashing names suffixed."""
    parcels = read_source(spark, source_dir, "parcels").select("id", "regionidzip", "regionidcity")
    modes = (city_mode_per_zip(spark, source_dir)
             .select(F.col("zips").alias("regionidzip"), F.col("most_regionid").alias("regionidcity")))
    out = joins.join_left_suffixed(parcels, broadcast_if_small(modes), "regionidzip", "regionidzip")
    return out.select("id", "regionidzip", "regionidcity_x", "regionidcity_y")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the source tables)

GEOLOCATED_PARCELS_SQL = """
SELECT * FROM parcels WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

SINGLE_FAMILY_PARCELS_SQL = f"""
SELECT * FROM parcels
WHERE propertylandusetypeid IN ({", ".join(map(str, config.SINGLE_FAMILY_LAND_USE))})
"""

LATEST_PREDICTION_PER_PARCEL_SQL = """
SELECT p.id, p.parcelid, p.logerror, p.transactiondate
FROM predictions p
JOIN (SELECT parcelid, max(transactiondate) AS d FROM predictions
      WHERE transactiondate IS NOT NULL GROUP BY parcelid) m
  ON p.parcelid = m.parcelid AND p.transactiondate = m.d
"""

LATEST_TRANSACTION_DATE_SQL = """
SELECT parcelid, max(transactiondate) AS latest_date FROM predictions
WHERE transactiondate IS NOT NULL GROUP BY parcelid
"""

PARCELS_WITH_LATEST_PREDICTION_SQL = f"""
SELECT pa.id, pa.parcelid, l.logerror, l.transactiondate, pa.taxvaluedollarcnt
FROM parcels pa JOIN ({LATEST_PREDICTION_PER_PARCEL_SQL}) l ON pa.parcelid = l.parcelid
"""

DESCRIBE_PARCEL_CODES_SQL = (
    "SELECT pa.id, pa.parcelid, "
    + ", ".join(f"pa.{c}" for c in schemas.LOOKUP_CODES) + ", "
    + ", ".join(f"l{i}.{d}" for i, (_, _, d) in enumerate(schemas.LOOKUPS))
    + " FROM parcels pa "
    + " ".join(f"LEFT JOIN {t} l{i} ON pa.{c} = l{i}.{c}"
               for i, (t, c, _) in enumerate(schemas.LOOKUPS)))

PARCELS_MISSING_CITY_SQL = """
SELECT id, parcelid, regionidzip, censustractandblock FROM parcels WHERE regionidcity IS NULL
"""

EXCLUDE_ZIP_SQL = """
SELECT id, parcelid, regionidzip FROM parcels WHERE regionidzip IS DISTINCT FROM 74417
"""

ZIPS_WITH_MISSING_CITY_PARCELS_SQL = """
SELECT id, parcelid, regionidzip, regionidcity FROM parcels p
WHERE EXISTS (SELECT 1 FROM parcels q WHERE q.regionidcity IS NULL
              AND q.regionidzip IS NOT DISTINCT FROM p.regionidzip)
"""

CITY_MODE_PER_ZIP_SQL = """
WITH c AS (
  SELECT regionidzip, regionidcity, count(*) AS n FROM parcels
  WHERE regionidzip IS NOT NULL AND regionidcity IS NOT NULL GROUP BY ALL
), t AS (SELECT regionidzip, max(n) AS top FROM c GROUP BY ALL)
SELECT c.regionidzip AS zips, min(c.regionidcity) AS most_regionid, max(c.n) AS num_rows,
       count(*) > 1 AS tied
FROM c JOIN t ON c.regionidzip = t.regionidzip AND c.n = t.top
GROUP BY c.regionidzip
"""

ATTACH_CITY_MODE_SUFFIXED_SQL = f"""
SELECT p.id, p.regionidzip, p.regionidcity AS regionidcity_x, m.most_regionid AS regionidcity_y
FROM parcels p LEFT JOIN ({CITY_MODE_PER_ZIP_SQL}) m ON p.regionidzip = m.zips
"""

# The extract jobs return the listed columns of the extract.
ACQUIRE_PARCEL_EXTRACT_SQL = EXTRACT_LISTED_SQL
CACHED_PARCEL_EXTRACT_SQL = EXTRACT_LISTED_SQL
