"""Tests for the physical plan properties needed to scale to large, skewed input."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carestrata import Sources
from carestrata.operators import timeline
from carestrata.operators.containment import find_contained_terms, join_on_substring
from carestrata.operators.lookup import lookup_join, salted_lookup_join
from carestrata.operators.ranking import keep_first_per_key
from carestrata.plans import (
    allergies,
    encounters,
    followup,
    identity,
    immunization,
    medication_errors,
    readmission,
)
from carestrata.session import ARROW_BATCH_SETTING
from carestrata.sources import hl7, xml_paths
from tests.brute_force.values import RUN_TIME
from tests.builders import hl7_file, make_msh, make_sources
from tests.support import assert_rows, make_df, settings_of

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_segment_table_avoids_shuffle_and_splits_each_file_once(spark, odd_dir, plan):
    files_df = Sources.from_tables(spark, odd_dir).feeds["hl7_files"]
    physical_plan = plan(
        hl7.build_segment_table(
            hl7.explode_message_lines(hl7.messages(files_df)), "PV1"
        )
    )
    assert not any(node in physical_plan for node in ("Exchange", "Python", "Arrow"))
    assert physical_plan.count("split(file_text") == 1


def test_feeds_are_parsed_once_per_job(spark, odd_dir, plan):
    sources = Sources.from_tables(spark, odd_dir)
    assert plan(encounters.silver_encounters(sources)).count("MapInArrow") == 1
    parsed_sources = sources.parsed_once(followup.READS)
    for physical_plan in (
        plan(build_table(parsed_sources))
        for build_table in followup.SILVER_TABLES.values()
    ):
        assert "MapInArrow" not in physical_plan and "file_text" not in physical_plan


def test_scans_prune_unused_columns(spark, odd_dir, plan):
    dim_date_df = immunization.dim_date(
        immunization.read_base_immunizations(Sources.from_tables(spark, odd_dir))
    )
    assert "ReadSchema: struct<date_raw:string>" in plan(dim_date_df)


def test_keep_first_per_key_reduces_before_shuffle(spark, plan):
    physical_plan = plan(
        keep_first_per_key(
            spark.range(9).withColumn("key", F.col("id") % 2), ["key"], ["id"]
        )
    )
    assert "Partial" in physical_plan.split("Exchange")[1]


def test_lookup_join_on_deduplicated_table_splits_skewed_partition(spark, plan):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = keep_first_per_key(
        spark.range(90_000).selectExpr("id % 50000 AS key", "id AS value"),
        ["key"],
        ["value"],
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings_of(spark, NO_BROADCAST_CONF | low_threshold_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"])
        baseline_df = skewed_df.join(lookup_df, "key", "left")
        assert len(joined_df.collect()) == len(baseline_df.collect()) == 90_000
    assert "skew=true" in plan(joined_df)
    assert "skew=true" not in plan(
        baseline_df
    ), "Spark now splits such joins itself, so the lookup can be simplified."


def test_salted_lookup_join_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(300_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "id + 1 AS value")
    with settings_of(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        totals_df = joined_df.agg(
            F.count("*"), F.count_if(F.col("value") == F.col("key") + 1)
        )
        assert_rows(totals_df, [(300_000, 100_000 + 66)])
        assert joined_df.filter("key = 0").select("task").distinct().count() > 1


def test_master_id_lookup_spreads_placeholder_patient_across_partitions(spark):
    skewed_df = spark.range(9_000, numPartitions=8).selectExpr(
        "'CSV' AS source_system",
        "IF(id % 3 = 0, 'walk-in', string(id)) AS source_patient_id",
    )
    patient_map_df = make_df(
        spark,
        "source_system string, source_patient_id string, mpi_id string",
        [("CSV", "walk-in", "M")],
    )
    with settings_of(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        mapped_df = identity.with_master_id(skewed_df, patient_map_df).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = [
            row["count"]
            for row in mapped_df.filter("mpi_id = 'M'")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(rows_per_task) == 3_000 and len(rows_per_task) > 1


def test_terms_with_long_common_prefix_match_only_containing_texts(spark):
    terms_df = spark.range(1_000).selectExpr(
        "concat(repeat('a shared opening ', 4), '<', id, '>') AS term"
    )
    texts_df = terms_df.selectExpr("concat('before ', term, ' after') AS text")
    assert find_contained_terms(texts_df, "text", terms_df, "term").count() == 1_000


def test_open_ended_stay_links_errors_without_row_explosion(spark, monkeypatch):
    captured_edges = []
    original_cell_edges = timeline._cell_edges
    monkeypatch.setattr(
        timeline,
        "_cell_edges",
        lambda *args: captured_edges.append(original_cell_edges(*args))
        or captured_edges[0],
    )
    stay = ("P", "open", datetime(2020, 1, 1), datetime(9999, 12, 31))
    stays_df = make_df(
        spark,
        "patient_key string, term string, start_dt timestamp_ntz, end_dt timestamp_ntz",
        [stay],
    )
    incidents = [(str(year), "P", datetime(year, 6, 1)) for year in (2019, 2024, 9000)]
    errors_df = make_df(
        spark,
        "error_id string, patient_key string, incident_datetime timestamp_ntz",
        incidents,
    )
    linked_df = medication_errors.error_fact(errors_df, stays_df, RUN_TIME).select(
        "error_id", "encounter_key"
    )
    assert_rows(linked_df, [("2019", None), ("2024", "open"), ("9000", "open")])
    assert captured_edges[0].count() <= 5


def test_measures_scale_to_one_patient_with_100k_encounters(spark, plan):
    """Use a five-minute visit every ten minutes. A self-join on this patient would produce ten billion pairs."""
    num_visits = 100_000
    visits_df = spark.range(num_visits).selectExpr(
        "IF(id >= 0, 'hot', 'other') AS patient_id",
        "string(id) AS encounter_id",
        "'INPATIENT' AS class_norm",
        "TIMESTAMP_NTZ '2020-01-01' + id * INTERVAL 10 MINUTES AS admit_ts",
        "admit_ts + INTERVAL 5 MINUTES AS discharge_ts",
    )
    utc_visits_df = visits_df.selectExpr(
        "patient_id AS mpi_id",
        "encounter_id",
        "timestamp_seconds(bigint(encounter_id) * 600) AS admit_ts",
        "timestamp_seconds(bigint(encounter_id) * 600 + 300) AS discharge_ts",
    )
    errors_df = visits_df.selectExpr(
        "encounter_id AS error_id",
        "md5(patient_id) AS patient_key",
        "admit_ts - INTERVAL 1 MINUTE AS incident_datetime",
    )
    with settings_of(spark, NO_BROADCAST_CONF):
        fact_df = readmission.readmission_fact(visits_df)
        readmits_df = followup.find_early_readmissions(utc_visits_df)
        linked_df = medication_errors.error_fact(
            errors_df, encounters.stays(visits_df), RUN_TIME
        )
        for physical_plan in map(plan, (fact_df, readmits_df, linked_df)):
            assert not any(
                node in physical_plan
                for node in ("Cartesian", "NestedLoop", "SinglePartition")
            )
        assert (
            fact_df.filter(
                "next_admit_ts_any = discharge_date + INTERVAL 5 MINUTES"
            ).count()
            == num_visits - 1
        )
        assert (
            readmits_df.filter(
                "readmit_count = 48 * 6 + 5 - bigint(prior_enc_id) % 6"
            ).count()
            > num_visits - 49 * 6
        )
        assert linked_df.filter("encounter_key = error_id").count() == num_visits


def test_long_texts_are_fully_processed_in_linear_time(spark):
    """A quadratic implementation would take hours on inputs this long."""
    padded_df = make_df(
        spark, "name string", [("a" + " " * 1_000_000 + "b (finding) (substance)",)]
    )
    assert_rows(
        padded_df.select(F.length(allergies.strip_qualifiers("name"))), [(1_000_002,)]
    )

    words = [f"<{i:x}>" for i in range(50_000)]
    texts_df = make_df(spark, "text string", [("".join(words),)])
    terms_df = make_df(spark, "term string", zip(words[-3:]))
    with settings_of(spark, NO_BROADCAST_CONF):
        assert_rows(
            join_on_substring(texts_df, "text", terms_df, "term").select("term"),
            zip(words[-3:]),
        )


def test_parses_hl7_file_with_50k_messages(spark):
    sources = make_sources(
        spark,
        hl7_files=[hl7_file("batch.hl7", *[make_msh(), "PID|1||P1", "NTE|1"] * 50_000)],
    )
    note_stats_df = (
        sources.segment("NTE")
        .groupBy("patient_id")
        .agg(F.count("*"), F.max("message_row"))
    )
    assert_rows(note_stats_df, [("P1", 50_000, 149_998)])


def test_xml_parsing_limits_arrow_batch_size_by_default(spark):
    default_session = spark.newSession()
    default_session.conf.unset(ARROW_BATCH_SETTING)
    xml_df = default_session.range(300, numPartitions=1).selectExpr(
        "concat('<a>', id, repeat(' ', 100000), '</a>') AS doc"
    )
    parsed_df = xml_paths.project_xml(
        xml_df, "doc", xml_paths.Record(number=xml_paths.Text()), {}
    )
    assert_rows(parsed_df.select("doc.content.number"), [(str(n),) for n in range(300)])

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    assert (
        xml_df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
        < 5 << 20
    )


def test_xml_parsing_preserves_configured_batch_size_and_yields_chunks(spark):
    shape = xml_paths.Record(number=xml_paths.Text())
    with settings_of(spark, {ARROW_BATCH_SETTING: "32m"}):
        xml_paths.project_xml(
            spark.range(1).selectExpr("'<a/>' AS doc"), "doc", shape, {}
        )
        assert spark.conf.get(ARROW_BATCH_SETTING) == "32m"
    chunks = list(
        xml_paths._parse_xml_batches(
            pa.array([f"<a>{n:<600000}</a>" for n in range(5)]), shape, {}
        )
    )
    assert [row_slice for row_slice, _ in chunks] == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]
    assert [result[-1] for _, results in chunks for result in results] == [
        (str(n),) for n in range(5)
    ]
