"""C-CDA XML paths and field mappings for the eleven clinical domains."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.text import first_non_empty
from carestrata.sources.xml_paths import (
    Attribute,
    ArrayOf,
    NestedText,
    Record,
    RoutedArrays,
    Text,
)

NAMESPACE = "urn:hl7-org:v3"


def v3(path: str) -> str:
    """Qualify every element name in `path` with the CDA namespace."""
    return re.sub(r"\w+", lambda match: f"{{{NAMESPACE}}}{match[0]}", path)


SECTIONS = v3(".//structuredBody/component/section")
SECTION_TITLE = Text(v3("title"))
SECTION_CODE = Attribute(v3("code"), "code")
SECTION_CODE_SYSTEM = Attribute(v3("code"), "codeSystem")

DOCUMENT_ID = Record(v3("id"), root=Attribute("root"), extension=Attribute("extension"))
PATIENT_IDS = ArrayOf(
    v3(".//recordTarget/patientRole/id"),
    item=Record(
        **{
            name: Attribute(name)
            for name in ("root", "extension", "assigningAuthorityName")
        }
    ),
)
PATIENT = Record(
    v3("recordTarget"),
    v3("patientRole"),
    street_address_line=Text(v3("addr"), v3("streetAddressLine")),
    city=Text(v3("addr"), v3("city")),
    state=Text(v3("addr"), v3("state")),
    postal_code=Text(v3("addr"), v3("postalCode")),
    country=Text(v3("addr"), v3("country")),
    telecoms=ArrayOf(v3("telecom"), item=Attribute("value")),
    birth_time=Attribute(v3("patient"), v3("birthTime"), "value"),
    gender_code=Attribute(v3("patient"), v3("administrativeGenderCode"), "code"),
    race_code=Attribute(v3("patient"), v3("raceCode"), "code"),
    ethnicity_code=Attribute(v3("patient"), v3("ethnicGroupCode"), "code"),
    patient_id_root=Attribute(v3("id"), "root"),
    patient_id_extension=Attribute(v3("id"), "extension"),
    language_code=Attribute(
        v3("patient"), v3("languageCommunication"), v3("languageCode"), "code"
    ),
    given_name=Text(v3("patient"), v3("name"), v3("given")),
    family_name=Text(v3("patient"), v3("name"), v3("family")),
)

# Narrative elements that source systems often send without the CDA namespace.
NARRATIVE_ELEMENTS = {
    name: v3(name) for name in ("table", "thead", "tbody", "tr", "th", "td", "item")
}

_CELLS = ArrayOf(v3("td"), item=NestedText())
NARRATIVE_TABLE = Record(
    v3("text"),
    v3(".//table"),
    head=ArrayOf(v3("thead"), v3("tr"), v3("th"), item=NestedText()),
    body_rows=ArrayOf(v3("tbody"), v3("tr"), item=_CELLS),
    own_rows=ArrayOf(v3("tr"), item=_CELLS),
)
NARRATIVE_ITEMS = ArrayOf(v3("text"), v3(".//item"), item=NestedText())

_MATERIAL_PATH = ".//consumable//manufacturedProduct//manufacturedMaterial//"
_TIME_FIELDS = {
    "at": Attribute(v3("effectiveTime"), "value"),
    "low": Attribute(v3("effectiveTime"), v3("low"), "value"),
    "high": Attribute(v3("effectiveTime"), v3("high"), "value"),
}


def _build_concept_record(*path_steps: str) -> Record:
    return Record(
        *map(v3, path_steps),
        code=Attribute("code"),
        display=Attribute("displayName"),
        original=Text(v3("originalText")),
        system_name=Attribute("codeSystemName"),
        system_id=Attribute("codeSystem"),
    )


def _select_act_or_observation(**fields) -> ArrayOf:
    """Select a section's direct child entries, reading `fields` from each entry's act or observation."""
    return ArrayOf(
        v3("entry"),
        item=Record(
            **{tag: Record(v3(tag), **fields) for tag in ("act", "observation")}
        ),
    )


def _coalesce_statement(entry: Column) -> Column:
    return F.coalesce(entry["act"], entry["observation"])


def _start(statement: Column) -> Column:
    return first_non_empty(statement["at"], statement["low"])


def _label(concept: Column) -> Column:
    return first_non_empty(concept["display"], concept["original"])


def _map_concept(concept: Column) -> dict[str, Column]:
    return {
        "description": concept["display"],
        "code_system": concept["system_name"],
        "code": concept["code"],
    }


def _map_medication(statement: Column) -> dict[str, Column]:
    product = statement["concept"]
    return {
        "start_raw": statement["low"],
        "stop_raw": statement["high"],
        "description": F.nvl2(product, _label(product), statement["material"]),
        "code_system": first_non_empty(product["system_name"], product["system_id"]),
        "code": product["code"],
    }


def _map_measurement(statement: Column) -> dict[str, Column]:
    passthrough_fields = {
        name: statement[name] for name in ("description", "code", "value", "unit")
    }
    return {
        "start_raw": _start(statement),
        "code_system": F.lit("LOINC"),
        **passthrough_fields,
    }


def _map_coded_period(statement: Column) -> dict[str, Column]:
    return {
        "start_raw": statement["low"],
        "stop_raw": statement["high"],
        **_map_concept(statement["concept"]),
    }


def _map_immunization(statement: Column) -> dict[str, Column]:
    return {"start_raw": _start(statement), **_map_concept(statement["concept"])}


def _map_activity(statement: Column) -> dict[str, Column]:
    concept = statement["concept"]
    return {
        "start_raw": _start(statement),
        "stop_raw": statement["high"],
        "description": _label(concept),
        "code": concept["code"],
    }


def _map_procedure(statement: Column) -> dict[str, Column]:
    return {
        **_map_activity(statement),
        "code_system": statement["concept"]["system_name"],
    }


def _map_allergy(statement: Column) -> dict[str, Column]:
    substance = statement["concept"]
    return {
        "start_raw": F.nvl2(
            statement["low_element"], statement["low"], statement["at"]
        ),
        "stop_raw": statement["high"],
        "description": F.coalesce(_label(substance), statement["substance"]),
        "code": substance["code"],
    }


def _map_social_history(statement: Column) -> dict[str, Column]:
    answer = statement["answer"]
    value = first_non_empty(answer["display"], answer["code"], answer["text"])
    return {**_map_activity(statement), "value": value, "unit": answer["unit"]}


@dataclass(frozen=True)
class DomainSpec:
    """Rules for extracting one domain table's rows from a document.

    Attributes:
        title: regex searched for in the lowercased section title to select this domain's sections.
        found: selector that extracts one item per candidate row from a matching section.
        fields: function that maps a clinical statement to the row's fields.
        columns: field names of the domain table.
        statement: optional function that extracts the statement nested in an item; items without one are dropped.
        section_codes: codes that select a section regardless of its title.
        description_headers: header aliases for the description column; if set, enables the narrative table fallback.
        reads_list: whether to use narrative list items as the final fallback.
    """

    title: str
    found: ArrayOf
    fields: Callable[[Column], dict[str, Column]]
    columns: tuple[str, ...] = (
        "start_raw",
        "stop_raw",
        "description",
        "code_system",
        "code",
    )
    statement: Callable[[Column], Column] | None = None
    section_codes: tuple[str, ...] = ()
    description_headers: tuple[str, ...] = ()
    reads_list: bool = False

    def section_shape(self) -> Record:
        selectors = {"found": self.found}
        if self.description_headers:
            selectors["table"] = NARRATIVE_TABLE
        if self.reads_list:
            selectors["items"] = NARRATIVE_ITEMS
        return Record(**selectors)


def _build_measurement_domain(title_pattern: str) -> DomainSpec:
    observation = Record(
        at=_TIME_FIELDS["at"],
        low=_TIME_FIELDS["low"],
        description=Attribute(v3("code"), "displayName"),
        code=Attribute(v3("code"), "code"),
        value=Attribute(v3("value"), "value"),
        unit=Attribute(v3("value"), "unit"),
    )
    columns = ("start_raw", "description", "code_system", "code", "value", "unit")
    return DomainSpec(
        title_pattern,
        ArrayOf(v3(".//observation"), item=observation),
        _map_measurement,
        columns,
    )


_ALLERGEN_PATH = ".//participant/participantRole/playingEntity"

DOMAINS = {
    "medications": DomainSpec(
        "^medication",
        ArrayOf(
            v3(".//entry"),
            item=Record(
                v3(".//substanceAdministration"),
                low=Attribute(v3(".//low"), "value"),
                high=Attribute(v3(".//high"), "value"),
                concept=_build_concept_record(_MATERIAL_PATH + "code"),
                material=Text(v3(_MATERIAL_PATH + "name")),
            ),
        ),
        _map_medication,
    ),
    "vitals": _build_measurement_domain("vital"),
    "results": _build_measurement_domain("result"),
    "problems": DomainSpec(
        "problem",
        ArrayOf(
            v3(".//observation"),
            item=Record(**_TIME_FIELDS, concept=_build_concept_record("value")),
        ),
        _map_coded_period,
    ),
    "procedures": DomainSpec(
        "procedure|surger",
        ArrayOf(
            v3(".//procedure"),
            item=Record(**_TIME_FIELDS, concept=_build_concept_record("code")),
        ),
        _map_procedure,
    ),
    "encounters": DomainSpec(
        "encounter",
        ArrayOf(
            v3(".//encounter"),
            item=Record(**_TIME_FIELDS, concept=_build_concept_record("code")),
        ),
        _map_coded_period,
    ),
    "immunizations": DomainSpec(
        "immunization",
        ArrayOf(
            v3(".//substanceAdministration"),
            item=Record(
                **_TIME_FIELDS, concept=_build_concept_record(_MATERIAL_PATH + "code")
            ),
        ),
        _map_immunization,
        columns=("start_raw", "description", "code_system", "code"),
    ),
    "functional_status": _build_measurement_domain("functional"),
    "allergies": DomainSpec(
        "allerg",
        _select_act_or_observation(
            **_TIME_FIELDS,
            low_element=Text(v3("effectiveTime"), v3("low")),
            concept=_build_concept_record(_ALLERGEN_PATH, "code"),
            substance=Text(v3(_ALLERGEN_PATH), v3("name")),
        ),
        _map_allergy,
        statement=_coalesce_statement,
        section_codes=("48765-2", "29299-5"),
        description_headers=("description", "substance", "allergen"),
    ),
    "plan_of_care": DomainSpec(
        "plan of care|care plan|^plan$",
        _select_act_or_observation(
            **_TIME_FIELDS, concept=_build_concept_record("code")
        ),
        _map_activity,
        statement=_coalesce_statement,
        description_headers=("description", "plan", "care plan", "activity"),
        reads_list=True,
    ),
    "social_history": DomainSpec(
        "social",
        ArrayOf(
            v3("entry"),
            item=Record(
                v3("observation"),
                **_TIME_FIELDS,
                concept=_build_concept_record("code"),
                answer=Record(
                    v3("value"),
                    display=Attribute("displayName"),
                    code=Attribute("code"),
                    text=Text(),
                    unit=Attribute("unit"),
                ),
            ),
        ),
        _map_social_history,
        columns=(
            "start_raw",
            "stop_raw",
            "description",
            "code_system",
            "code",
            "value",
            "unit",
        ),
        description_headers=("description", "item", "topic"),
        reads_list=True,
    ),
}


def route_domain_sections(domain_names: Sequence[str]) -> RoutedArrays:
    """Route sections to the given domains by title or code. A section can match multiple domains."""
    routing_rules = [
        (name, re.compile(DOMAINS[name].title).search, DOMAINS[name].section_codes)
        for name in domain_names
    ]

    def match_domains(title_and_code: tuple[str | None, str | None]) -> list[str]:
        title = (title_and_code[0] or "").lower()
        code = (title_and_code[1] or "").strip()
        return [
            name
            for name, search_title, codes in routing_rules
            if search_title(title) or code in codes
        ]

    section_shapes = {name: DOMAINS[name].section_shape() for name in domain_names}
    return RoutedArrays(
        SECTIONS,
        Record(title=SECTION_TITLE, code=SECTION_CODE),
        match_domains,
        **section_shapes,
    )
