"""Reference SQL of the extract: geolocated parcels joined to the predictions
rows on their parcel's latest sale date, plus the seven code descriptions.

Written as aggregate-and-join-back, independent of the window plan the job
uses.  Tests run it on DuckDB over views named like the source tables.
"""

from __future__ import annotations

from parcelframe import schemas


def nan_null(expr: str) -> str:
    """DuckDB expression with NaN turned into NULL."""
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def _clean_cols(alias: str) -> str:
    return ", ".join(
        (nan_null(f"{alias}.{f.name}") + f" AS {f.name}") if f.dataType.typeName() == "double"
        else f"{alias}.{f.name}" for f in schemas.PARCELS.fields)


# Parcels with NaN turned into NULL.
PARCELS_CLEAN_SQL = f"SELECT {_clean_cols('pa')} FROM parcels pa"

_desc_cols = ", ".join(f"l{i}.{desc}" for i, (_, _, desc) in enumerate(schemas.LOOKUPS))
_lookup_joins = "\n".join(
    f"LEFT JOIN {table} l{i} ON pa.{code} = l{i}.{code}"
    for i, (table, code, _) in enumerate(schemas.LOOKUPS))

EXTRACT_SQL = f"""
WITH recent AS (
  SELECT parcelid, max(transactiondate) AS transactiondate
  FROM predictions WHERE transactiondate IS NOT NULL GROUP BY parcelid
), est AS (
  SELECT p.parcelid, p.logerror, p.transactiondate
  FROM predictions p JOIN recent r
    ON p.parcelid = r.parcelid AND p.transactiondate = r.transactiondate
)
SELECT {_clean_cols('pa')}, est.logerror, est.transactiondate, {_desc_cols}
FROM parcels pa
JOIN est ON pa.parcelid = est.parcelid
{_lookup_joins}
WHERE pa.latitude IS NOT NULL AND pa.longitude IS NOT NULL
"""

# The columns an extract job returns.
EXTRACT_LISTED_SQL = ("SELECT " + ", ".join(schemas.EXTRACT_LISTED)
                      + f" FROM ({EXTRACT_SQL}) x")


def with_extract(body: str) -> str:
    """Prefix ``body`` with the extract as the CTE ``extract``."""
    return f"WITH extract AS ({EXTRACT_SQL})\n{body}"


def with_parcels_clean(body: str) -> str:
    """Prefix ``body`` with NaN-free parcels as the CTE ``pc``."""
    return f"WITH pc AS ({PARCELS_CLEAN_SQL})\n{body}"
