"""Declared schemas of the source tables and the extract.

Sources are always read with these schemas, so a file whose types drift fails
at the scan instead of producing silently different results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
}


def _struct(spec: str, not_null: tuple[str, ...] = ()) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], name not in not_null))
    return T.StructType(fields)


# Parcel assessment record: 59 columns in table order.
PARCELS = _struct(
    "id bigint, parcelid bigint, airconditioningtypeid bigint, architecturalstyletypeid bigint, "
    "basementsqft double, bathroomcnt double, bedroomcnt int, buildingqualitytypeid bigint, "
    "buildingclasstypeid bigint, calculatedbathnbr double, decktypeid bigint, "
    "threequarterbathnbr int, finishedfloor1squarefeet double, calculatedfinishedsquarefeet double, "
    "finishedsquarefeet6 double, finishedsquarefeet12 double, finishedsquarefeet13 double, "
    "finishedsquarefeet15 double, finishedsquarefeet50 double, fips bigint, fireplacecnt int, "
    "fireplaceflag int, fullbathcnt int, garagecarcnt int, garagetotalsqft double, "
    "hashottuborspa int, heatingorsystemtypeid bigint, latitude bigint, longitude bigint, "
    "lotsizesquarefeet double, numberofstories int, poolcnt int, poolsizesum double, "
    "pooltypeid10 int, pooltypeid2 int, pooltypeid7 int, propertycountylandusecode string, "
    "propertylandusetypeid bigint, propertyzoningdesc string, rawcensustractandblock double, "
    "censustractandblock bigint, regionidcounty bigint, regionidcity bigint, regionidzip bigint, "
    "regionidneighborhood bigint, roomcnt int, storytypeid bigint, typeconstructiontypeid bigint, "
    "unitcnt int, yardbuildingsqft17 double, yardbuildingsqft26 double, yearbuilt bigint, "
    "taxvaluedollarcnt double, structuretaxvaluedollarcnt double, landtaxvaluedollarcnt double, "
    "taxamount double, assessmentyear bigint, taxdelinquencyflag string, taxdelinquencyyear bigint",
    not_null=("id", "parcelid"),
)

# One row per recorded sale: the log error of the price estimate.
PREDICTIONS = _struct(
    "id bigint, parcelid bigint, logerror double, transactiondate date",
    not_null=("id", "parcelid", "logerror"),
)

# The seven code lookups, in the order the extract attaches them:
# (table name, code column, description column).
LOOKUPS = (
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
)

LOOKUP_SCHEMAS = {
    table: T.StructType([
        T.StructField(code, T.LongType(), False),
        T.StructField(desc, T.StringType(), False),
    ])
    for table, code, desc in LOOKUPS
}

SOURCE_SCHEMAS = {"parcels": PARCELS, "predictions": PREDICTIONS, **LOOKUP_SCHEMAS}

LOOKUP_CODES = tuple(code for _, code, _ in LOOKUPS)
LOOKUP_DESCRIPTIONS = tuple(desc for _, _, desc in LOOKUPS)

# The full extract: every parcels column once, then the sale, then descriptions.
EXTRACT = T.StructType(
    list(PARCELS.fields)
    + [T.StructField("logerror", T.DoubleType(), True),
       T.StructField("transactiondate", T.DateType(), True)]
    + [T.StructField(desc, T.StringType(), True) for desc in LOOKUP_DESCRIPTIONS]
)

# The columns an extract job returns.
EXTRACT_LISTED = (
    "id", "parcelid", "latitude", "longitude", "lotsizesquarefeet", "taxamount",
    "logerror", "transactiondate",
    "airconditioningtypeid", "airconditioningdesc",
    "architecturalstyletypeid", "architecturalstyledesc",
    "heatingorsystemtypeid", "heatingorsystemdesc",
    "propertylandusetypeid", "propertylandusedesc",
    "storytypeid", "storydesc",
    "typeconstructiontypeid", "typeconstructiondesc",
    "buildingclasstypeid", "buildingclassdesc",
)
