"""The default weather code lookup table, used when a job is not given one."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docktide.sources import schemas

# WMO weather interpretation codes, with the French labels stored in the history table.
DESCRIPTIONS = {
    0: "Ciel dégagé",
    1: "Principalement dégagé",
    2: "Partiellement nuageux",
    3: "Couvert",
    45: "Brouillard",
    48: "Brouillard",
    51: "Bruine faible",
    53: "Bruine modérée",
    55: "Bruine forte",
    56: "Bruine verglaçante",
    57: "Bruine verglaçante",
    61: "Pluie faible",
    63: "Pluie modérée",
    65: "Pluie forte",
    66: "Pluie verglaçante",
    67: "Pluie verglaçante",
    71: "Neige faible",
    73: "Neige modérée",
    75: "Neige forte",
    77: "Grains de neige",
    80: "Averses faibles",
    81: "Averses modérées",
    82: "Averses fortes",
    85: "Averses de neige",
    86: "Averses de neige",
    95: "Orage",
    96: "Orage avec grêle",
    99: "Orage avec grêle",
}


def builtin_codes(spark: SparkSession) -> DataFrame:
    """Return the lookup table as a local relation, so Spark knows it is small enough to broadcast."""
    columns = [list(DESCRIPTIONS), list(DESCRIPTIONS.values())]
    table = pa.table(columns, names=schemas.WEATHER_CODES_SCHEMA.names)
    return spark.createDataFrame(table, schemas.WEATHER_CODES_SCHEMA)
