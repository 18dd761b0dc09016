"""A persistent allergen dimension and allergy fact table, with surrogate keys that are stable across refreshes."""

from __future__ import annotations

from pyspark.sql import SparkSession

from carestrata.plans import allergies
from carestrata.sources.feeds import validate_table_columns
from carestrata.sources.parsed import Sources
from carestrata.storage.scratch import scratch_scope, stage
from carestrata.storage.warehouse import Tables, Warehouse

INPUTS = ("csv_allergies", "hl7_files", "ccda_files", "allergen_map")
DIMENSION_TABLE = "mart_dim_allergen"
FACT_TABLE = "mart_fact_allergy"


def refresh_from_tables(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Tables:
    """Validate the feed tables in `input_folder` and refresh the mart in the warehouse at `output_folder`."""
    validate_table_columns(spark, input_folder, INPUTS)
    return refresh_mart(
        Sources.from_tables(spark, input_folder), Warehouse(spark, output_folder)
    )


def refresh_mart(sources: Sources, warehouse: Warehouse) -> Tables:
    """Add new allergens to the dimension and overwrite the fact table.

    The dimension is append-only and published first, so referential integrity holds even if the job is interrupted.
    """
    with scratch_scope(warehouse.spark):
        silver = allergies.silver_allergy_from_feeds(sources)
        events = stage(
            allergies.build_allergy_fact(silver, sources.feeds["allergen_map"])
        )
        existing = warehouse.published(
            DIMENSION_TABLE, like=allergies.extend_allergen_dimension(None, events)
        )
        dimension = warehouse.publish(
            DIMENSION_TABLE, allergies.extend_allergen_dimension(existing, events)
        )
        return {
            DIMENSION_TABLE: dimension,
            FACT_TABLE: warehouse.publish(
                FACT_TABLE, allergies.assign_surrogate_keys(dimension, events)
            ),
        }
