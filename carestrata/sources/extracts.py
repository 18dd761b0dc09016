"""Parse numbered raw lines from CSV extracts into entity tables with string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestrata.functions.delimited import has_open_quote, split_fields
from carestrata.functions.text import classify, or_empty, stripped
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project

LINEAGE_COLUMNS = ("src_filename", "src_row_number")

# The columns of each extract, in file order.
_LAYOUTS = {
    "allergies": """start_raw stop_raw patient encounter code code_system description allergy_type category
        reaction1 description1 severity1 reaction2 description2 severity2""",
    "careplans": "id start_raw stop_raw patient encounter code description reasoncode reasondescription",
    "claims": """id patientid providerid primarypatientinsuranceid secondarypatientinsuranceid departmentid
        patientdepartmentid diagnosis1 diagnosis2 diagnosis3 diagnosis4 diagnosis5 diagnosis6 diagnosis7 diagnosis8
        referringproviderid appointmentid currentillnessdate servicedate supervisingproviderid status1 status2
        statusp outstanding1 outstanding2 outstandingp lastbilleddate1 lastbilleddate2 lastbilleddatep
        healthcareclaimtypeid1 healthcareclaimtypeid2""",
    "claims_transactions": """id claimid chargeid patientid type amount method fromdate todate placeofservice
        procedurecode modifier1 modifier2 diagnosisref1 diagnosisref2 diagnosisref3 diagnosisref4 units departmentid
        notes unitamount transferoutid transfertype payments adjustments transfers outstanding appointmentid
        linenote patientinsuranceid feescheduleid providerid supervisingproviderid""",
    "conditions": "start_raw stop_raw patient encounter code description",
    "devices": "start stop patient encounter code description udi",
    "encounters": """id start_raw stop_raw patient organization provider payer encounterclass code description
        base_encounter_cost total_claim_cost payer_coverage reasoncode reasondescription""",
    "imaging_studies": """id date patient encounter series_uid bodysite_code bodysite_description modality_code
        modality_description instance_uid sop_code sop_description procedure_code""",
    "immunizations": "date_raw patient encounter code description base_cost",
    "medications": """start_raw stop_raw patient payer encounter code description base_cost payer_coverage dispenses
        totalcost reasoncode reasondescription""",
    "observations": "date patient encounter category code description value units type",
    "organizations": "id name address city state zip lat lon phone revenue utilization",
    "patients": """id birthdate deathdate ssn drivers passport prefix first_name last_name suffix maiden marital race
        ethnicity gender birthplace address city state county fips zip lat lon healthcare_expenses
        healthcare_coverage income""",
    "payers": """id name ownership address city state_headquartered zip phone amount_covered amount_uncovered revenue
        covered_encounters uncovered_encounters covered_medications uncovered_medications covered_procedures
        uncovered_procedures covered_immunizations uncovered_immunizations unique_customers qols_avg member_months""",
    "payer_transitions": "patient memberid start_date end_date payer secondary_payer plan_ownership owner_name",
    "procedures": "start stop patient encounter code description base_cost reasoncode reasondescription",
    "providers": "id organization name gender speciality address city state zip lat lon encounters procedures",
    "supplies": "date patient encounter code description quantity",
}
ENTITY_COLUMNS = {entity: tuple(names.split()) for entity, names in _LAYOUTS.items()}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Expected columns of the observations extract, used when reading it with validation.
OBSERVATION_COLUMNS = "date_raw patient encounter category code description value units value_type".split()

# Maps each allergy column that is read by name to its source header.
ALLERGY_HEADERS = {
    "patient": "PATIENT",
    "start_raw": "START",
    "code": "CODE",
    "description": "DESCRIPTION",
    "allergy_type": "TYPE",
    "category": "CATEGORY",
    "severity": "SEVERITY",
    "code_system": "SYSTEM",
}


def _base_name() -> Column:
    return F.substring_index("src_filename", "/", -1)


def filter_entity_lines(lines: DataFrame, *entities: str) -> DataFrame:
    """Return lines from all `<entity>.csv` files, including headers. The suffix filter is pushed down to the scan."""
    filenames = [f"{entity}.csv" for entity in entities]
    return lines.filter(
        reduce(or_, map(F.col("src_filename").endswith, filenames))
        & _base_name().isin(filenames)
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Split the data lines of all known entities into one value per entity column.

    Values map to columns by position: empty fields are '', missing fields are null and extra fields are dropped.
    `field_count` is the number of fields before padding or truncation.
    """
    column_counts = F.map_from_arrays(
        F.lit(list(ENTITY_COLUMNS)),
        F.lit([len(names) for names in ENTITY_COLUMNS.values()]),
    )
    column_count = F.try_element_at(column_counts, "entity")
    entity_lines = lines.filter(
        (F.col("src_row_number") > 1)
        & _base_name().isin([f"{name}.csv" for name in ENTITY_COLUMNS])
    )
    split_df = entity_lines.withColumns(
        {
            "entity": F.substring_index(_base_name(), ".", 1),
            "fields": split_fields("raw_line"),
        }
    )
    padded = F.concat(
        "fields", F.array_repeat(F.lit(None).cast("string"), column_count)
    )
    return project(
        split_df,
        "entity",
        *LINEAGE_COLUMNS,
        "load_ts",
        field_count=F.array_size("fields"),
        field_values=F.slice(padded, 1, column_count),
    )


def build_entity_table(records: DataFrame, entity: str) -> DataFrame:
    """Project one entity's `split_records` output into named columns, with lineage columns and the load timestamp."""
    column_exprs = (
        f"get(field_values, {i}) AS `{name}`"
        for i, name in enumerate(ENTITY_COLUMNS[entity])
    )
    return records.filter(F.col("entity") == entity).selectExpr(
        *column_exprs, *LINEAGE_COLUMNS, "load_ts"
    )


def read_entity(lines: DataFrame, entity: str) -> DataFrame:
    """Build one entity table from raw lines, filtering out other entities before splitting."""
    return build_entity_table(split_records(filter_entity_lines(lines, entity)), entity)


def validate_delimited_lines(
    lines: DataFrame, columns: Sequence[str], delimiter: str = ",", header: bool = True
) -> DataFrame:
    """Parse and validate delimited lines against the expected columns, returning a row for every data line.

    Valid lines populate `columns`, with empty and `NULL` fields converted to null. Rejected lines have a
    `reject_reason` ('empty', 'open_quote' or 'field_count') and retain their `raw_line`.
    """
    data_lines = lines.filter("src_row_number > 1") if header else lines
    reject_reason = classify(
        [
            (stripped(or_empty("raw_line")) == "", "empty"),
            (has_open_quote("raw_line", delimiter), "open_quote"),
            (F.array_size("fields") != len(columns), "field_count"),
        ]
    )
    validated_df = data_lines.withColumn(
        "fields", split_fields("raw_line", delimiter)
    ).withColumn("reject_reason", reject_reason)
    is_valid = F.isnull("reject_reason")
    fields = [F.get("fields", i) for i in range(len(columns))]
    values = {
        name: F.when(is_valid & ~field.isin("", "NULL"), field)
        for name, field in zip(columns, fields)
    }
    return project(
        validated_df,
        *LINEAGE_COLUMNS,
        **values,
        reject_reason="reject_reason",
        raw_line=F.when(~is_valid, F.col("raw_line")),
    )


def validate_json_lines(
    lines: DataFrame, schema: StructType, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse one JSON object per line and validate it against `schema`, returning a row for every line.

    Rejected lines have a `reject_reason` ('empty', 'malformed', 'not_object' or 'wrong_type'), retain their `raw_line`
    and have null data columns. Lineage columns come from the source line unless the parsed object provides them.
    """
    line = or_empty("raw_line")
    # Spark's parser ignores content after the first value. Only a single value parses in both an array and an object.
    array_length = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    sentinel = F.from_json(
        F.concat(F.lit('{"value":'), line, F.lit(',"last":1}')),
        "last int",
        _STRICT_JSON_OPTIONS,
    )["last"]
    reject_reason = classify(
        [
            (stripped(line) == "", "empty"),
            (
                ~F.coalesce((array_length == 1) & (sentinel == 1), F.lit(False)),
                "malformed",
            ),
            (~stripped(line).startswith("{"), "not_object"),
            (F.isnotnull("object._misfit"), "wrong_type"),
        ]
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_misfit"}
    parsed = F.from_json(line, StructType([*schema]).add("_misfit", "string"), options)
    validated_df = lines.withColumn("object", parsed).withColumn(
        "reject_reason", reject_reason
    )
    is_valid = F.isnull("reject_reason")
    values = {name: F.when(is_valid, F.col("object")[name]) for name in schema.names}
    lineage = {
        name: F.coalesce(values.get(name, name), name) for name in LINEAGE_COLUMNS
    }
    reject_columns = {
        "reject_reason": "reject_reason",
        "raw_line": F.when(~is_valid, F.col("raw_line")),
    }
    return project(
        validated_df, *passthrough_columns, **values | lineage | reject_columns
    )


def map_columns_by_header(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Read files with schema drift into a common schema. `headers` maps each output column to its source header.

    Column positions come from each file's first line. Headers are matched in full, case-insensitively, using the first
    occurrence of a duplicate. A column is null if its header is missing or the line has too few fields.
    """
    header_names = F.transform(split_fields("raw_line"), lambda name: F.upper(name))
    positions = F.array(
        *(
            F.array_position("names", header.upper()).cast("int") - 1
            for header in headers.values()
        )
    )
    layouts = project(
        lines.filter("src_row_number = 1").withColumn("names", header_names),
        "src_filename",
        places=positions,
    )
    data_lines = lookup_join(
        lines.filter("src_row_number > 1"), layouts, ["src_filename"]
    )
    values = {
        name: F.get("fields", F.get("places", i)) for i, name in enumerate(headers)
    }
    return project(
        data_lines.withColumn("fields", split_fields("raw_line")),
        *LINEAGE_COLUMNS,
        **values,
    )
