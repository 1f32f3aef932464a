"""JDBC readers for the display registry, zone names and service contracts in the fleet database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import LANDED_SCHEMAS

# Map landed table and column names to their database names. Columns are listed only where the names differ.
DATABASE_TABLES = {
    "displays": "display",
    "zones": "zona",
    "service_contracts": "contrato",
}
DATABASE_COLUMNS = {
    "id_display": "idDisplay",
    "id_zona": "idZona",
    "id_contrato": "idContrato",
    "fk_empresa": "fkEmpresa",
    "meta_disponibilidade": "metaDisponibilidade",
}


def read_dimension(
    spark: SparkSession,
    table_name: str,
    url: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one of ``DATABASE_TABLES`` over JDBC and convert it to the corresponding landed schema.

    ``options`` are Spark's JDBC options: credentials, and ``partitionColumn`` with its bounds for a parallel read.
    """
    reader = spark.read.format("jdbc").options(
        **{"url": url, "dbtable": DATABASE_TABLES[table_name], **(options or {})}
    )
    return to_landed_schema(reader.load(), table_name)


def to_landed_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Rename and cast database columns to match the landed table's schema."""
    return df.select(
        *(
            F.col(DATABASE_COLUMNS.get(field.name, field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in LANDED_SCHEMAS[table_name]
        )
    )
