"""Jobs that build the five measure families."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.jobs.master_data import ENCOUNTERS_TABLE, load_encounters
from carestrata.operators.shape import cluster_by_range
from carestrata.plans import (
    adverse_events,
    allergies,
    followup,
    immunization,
    medication_errors,
    quality,
    readmission,
)
from carestrata.plans.encounters import READS as ENCOUNTER_READS
from carestrata.plans.encounters import monthly_denominators, stays
from carestrata.session import run_concurrently
from carestrata.sources.parsed import ARRIVAL_COLUMN, CCDA, Sources
from carestrata.storage.scratch import scratch_scope
from carestrata.storage.warehouse import Tables, Warehouse


def build_readmission_fact(
    encounters: DataFrame,
    warehouse: Warehouse,
    horizon_days: int = readmission.HORIZON_DAYS,
) -> DataFrame:
    """Refresh `readmission_fact` from the stored `silver_encounters`."""
    return warehouse.overwrite(
        "readmission_fact", readmission.readmission_fact(encounters, horizon_days)
    )


def build_readmission_patient_dim(
    patients: DataFrame, discharges: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Refresh `readmission_patient_dim` for the patients in `discharges` (the fact table or its source rows)."""
    return warehouse.overwrite(
        "readmission_patient_dim",
        readmission.readmission_patient_dim(patients, discharges),
    )


def load_followup_silver(
    sources: Sources, warehouse: Warehouse, patient_map: DataFrame | None = None
) -> followup.SilverTables:
    """Refresh the encounter, notification and contact tables."""
    with scratch_scope(warehouse.spark):
        sources = sources.parsed_once(followup.READS)
        plans = {
            name: plan(sources, patient_map).drop(ARRIVAL_COLUMN)
            for name, plan in followup.SILVER_TABLES.items()
        }
        return followup.SilverTables(*warehouse.overwrite_all(plans).values())


def build_followup(
    sources: Sources, warehouse: Warehouse, patient_map: DataFrame | None = None
) -> Tables:
    """Build `followup_monthly` and its upstream tables from the feeds."""
    silver = load_followup_silver(sources, warehouse, patient_map)
    tables = warehouse.overwrite_all(
        {
            "followup_first_contact": followup.find_first_contacts(
                silver.notifications, silver.contacts
            ),
            "readmit_48h": followup.find_early_readmissions(silver.encounters),
        }
    )
    flags = followup.followup_flags(
        tables["followup_first_contact"], tables["readmit_48h"]
    )
    tables["followup_flags"] = warehouse.overwrite("followup_flags", flags)
    monthly = followup.followup_monthly(
        followup.with_attribution(tables["followup_flags"], silver)
    )
    tables["followup_monthly"] = warehouse.overwrite("followup_monthly", monthly)
    return tables


def load_allergies(
    sources: Sources, warehouse: Warehouse, patient_map: DataFrame | None = None
) -> DataFrame:
    """Refresh `allergy_normalized` (HL7 and CSV), and return `silver_allergy`, clustered by patient and time."""
    normalized = allergies.normalize_allergies(
        allergies.conform_allergies(sources, patient_map)
    )
    is_ccda = F.col("source_system") == CCDA
    # Each filter prunes entire branches of the union, so every feed is still read only once.
    stored = warehouse.overwrite("allergy_normalized", normalized.filter(~is_ccda))
    silver = allergies.silver_allergy(stored.unionByName(normalized.filter(is_ccda)))
    return warehouse.overwrite(
        "silver_allergy", cluster_by_range(silver, "mpi_id", "event_dt")
    )


def build_allergy_star(
    silver: DataFrame, allergen_map: DataFrame, warehouse: Warehouse
) -> Tables:
    """Refresh `fact_allergy_event`, then derive `dim_allergen` from it to guarantee referential integrity."""
    fact = warehouse.overwrite(
        "fact_allergy_event", allergies.build_allergy_fact(silver, allergen_map)
    )
    dimension = warehouse.overwrite(
        "dim_allergen", allergies.build_allergen_dimension(fact)
    )
    return {"fact_allergy_event": fact, "dim_allergen": dimension}


def build_ade_events(silver: DataFrame, warehouse: Warehouse) -> Tables:
    """Refresh `ade_events` and `ade_drug_events`."""
    events = warehouse.overwrite("ade_events", adverse_events.ade_events(silver))
    drug_events = warehouse.overwrite(
        "ade_drug_events", adverse_events.drug_events(events)
    )
    return {"ade_events": events, "ade_drug_events": drug_events}


def build_adverse_events(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    patient_map: DataFrame | None = None,
) -> Tables:
    """Build `ade_rate_monthly` and all other adverse event marts from the feeds."""
    silver = load_allergies(sources, warehouse, patient_map)
    tables = {"silver_allergy": silver, **build_ade_events(silver, warehouse)}
    events = tables["ade_events"]
    drug_events = tables["ade_drug_events"]
    tables |= warehouse.overwrite_all(
        {
            "ade_monthly": adverse_events.monthly_counts(events),
            "ade_patient_history": adverse_events.patient_history(
                drug_events, run_time
            ),
            "ade_patient_month": adverse_events.patient_months(events),
            "ade_top_agents": adverse_events.top_agents(drug_events),
            "ade_patient_top_agents": adverse_events.patient_top_agents(drug_events),
            **{
                f"ade_{mix}_mix": adverse_events.monthly_mix(events, [mix])
                for mix in adverse_events.MIXES
            },
        }
    )
    rates = adverse_events.monthly_rates(tables["ade_monthly"])
    tables["ade_rate_monthly"] = warehouse.overwrite("ade_rate_monthly", rates)
    return tables


def load_error_inputs(sources: Sources, warehouse: Warehouse, *names: str) -> Tables:
    """Refresh the named input tables for the medication-error rules, or all of them by default."""
    selected = {
        name: medication_errors.INPUTS[name]
        for name in names or medication_errors.INPUTS
    }
    with scratch_scope(warehouse.spark):
        sources = sources.parsed_once(
            *(read_spec for _, read_spec in selected.values())
        )
        return warehouse.overwrite_all(
            {name: plan(sources) for name, (plan, _) in selected.items()}
        )


def build_errors(
    sources: Sources, warehouse: Warehouse, encounters: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Refresh the rule inputs and return `med_errors` and `silver_encounters`, loading the latter if not provided."""

    def build_med_errors(parsed_sources: Sources) -> DataFrame:
        inputs = load_error_inputs(parsed_sources, warehouse)
        rules = parsed_sources.feeds["contraindication_rules"]
        return warehouse.overwrite(
            "med_errors", medication_errors.detect_errors(inputs, rules)
        )

    if encounters is not None:
        return build_med_errors(sources), encounters
    with scratch_scope(warehouse.spark):
        sources = sources.parsed_once(medication_errors.READS, ENCOUNTER_READS)
        jobs = [
            lambda: build_med_errors(sources),
            lambda: load_encounters(sources, warehouse),
        ]
        return tuple(run_concurrently(warehouse.spark, jobs))


def build_error_fact(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    encounters: DataFrame | None = None,
) -> Tables:
    """Run `build_errors`, then refresh `med_error_fact` and `med_errors_in_horizon`."""
    errors, encounters = build_errors(sources, warehouse, encounters)
    fact = warehouse.overwrite(
        "med_error_fact",
        medication_errors.error_fact(errors, stays(encounters), run_time),
    )
    in_horizon = warehouse.overwrite("med_errors_in_horizon", fact.filter("in_horizon"))
    return {
        ENCOUNTERS_TABLE: encounters,
        "med_error_fact": fact,
        "med_errors_in_horizon": in_horizon,
    }


def build_error_rates(
    fact: DataFrame, encounters: DataFrame, warehouse: Warehouse
) -> Tables:
    """Check that error ids are unique, and refresh the monthly counts, denominators and rates."""
    quality.require_no_violations(
        quality.find_duplicate_keys(fact, ["error_id"]), "error ids are unique"
    )
    tables = warehouse.overwrite_all(
        {
            "med_errors_monthly": medication_errors.count_monthly_errors(fact),
            "monthly_denominators": monthly_denominators(stays(encounters)),
        }
    )
    rates = medication_errors.monthly_rates(
        tables["med_errors_monthly"], tables["monthly_denominators"]
    )
    tables["med_error_rates_monthly"] = rates = warehouse.overwrite(
        "med_error_rates_monthly", rates
    )
    return tables | warehouse.overwrite_all(
        {
            "med_errors_per_1000_members": rates.drop(
                "encounters", "med_errors_per_1000_encounters"
            ),
            "med_errors_per_1000_encounters": rates.drop(
                "members", "med_errors_per_1000"
            ),
            "monthly_members": tables["monthly_denominators"].drop("admissions"),
            "monthly_admissions": tables["monthly_denominators"].drop("members"),
        }
    )


def build_medication_errors(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    encounters: DataFrame | None = None,
) -> Tables:
    """From the feeds and the rule table to `med_error_rates_monthly`, and every table on the way."""
    tables = build_error_fact(sources, warehouse, run_time, encounters)
    return tables | build_error_rates(
        tables["med_error_fact"], tables[ENCOUNTERS_TABLE], warehouse
    )


def load_immunizations(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Refresh `immunization_union`."""
    return warehouse.overwrite(
        "immunization_union",
        immunization.immunization_union(sources).drop(ARRIVAL_COLUMN),
    )


def build_immunization(sources: Sources, warehouse: Warehouse) -> Tables:
    """From the feeds to a checked `immunization_coverage`, with the enriched shots and the three dimensions."""
    doses = load_immunizations(sources, warehouse)
    tables = warehouse.overwrite_all(
        {
            "immunization_coverage": immunization.coverage(doses),
            "dim_vaccine": immunization.dim_vaccine(doses),
            "dim_date": immunization.dim_date(doses),
            "dim_location": immunization.dim_location(doses),
        }
    )
    enriched = warehouse.overwrite(
        "immunization_enriched",
        immunization.enrich_immunizations(doses, tables["dim_vaccine"]),
    )
    violations = tables["immunization_coverage"].filter(quality.exceeds_denominator())
    quality.require_no_violations(violations, "coverage never exceeds its denominator")
    return tables | {"immunization_union": doses, "immunization_enriched": enriched}
