"""Extract declared paths from XML documents into nested Spark columns of raw strings.

This is the only XML parsing step that runs in Python. `from_xml` cannot search at arbitrary depth or resolve
namespace prefixes, and the `xpath` functions re-parse the document for every path and fail the whole task on one
malformed document. All interpretation of the strings is left to Spark expressions.

Paths use ElementTree syntax. This module is pickled by value and its executor-side code uses nothing else from the
package, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from carestrata.session import limit_arrow_batch_size

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPTY = "empty"
MALFORMED = "malformed"
FAILED = "failed"
READ = "read"

_WHITE_SPACE = " \t\r\n"
# Flush results after this many input characters, since as Python objects they use several times as much memory.
_TEXT_BATCH_SIZE = 1 << 20


class Extractor:
    """Base class that extracts a value by following the first match of each step. Null if any step has no match."""

    data_type = StringType()

    def __init__(self, *steps: str):
        self.steps = steps

    def read(self, element: Element):
        for step in self.steps:
            element = element.find(step)
            if element is None:
                return None
        return self.value(element)

    def value(self, element: Element):
        raise NotImplementedError


class Attribute(Extractor):
    """Extracts an attribute value. The arguments are the path steps followed by the attribute name."""

    def __init__(self, *steps_and_name: str):
        *steps, self.name = steps_and_name
        super().__init__(*steps)

    def value(self, element):
        return element.get(self.name)


class Text(Extractor):
    """Extracts the text before the first child element, stripped of surrounding whitespace."""

    def value(self, element):
        return (element.text or "").strip(_WHITE_SPACE)


class NestedText(Extractor):
    """Extracts the text of an element and all its descendants, stripped of surrounding whitespace."""

    def value(self, element):
        return "".join(element.itertext()).strip(_WHITE_SPACE)


class Record(Extractor):
    """Extracts a struct whose fields are all read relative to the same element."""

    def __init__(self, *steps: str, **fields: Extractor):
        super().__init__(*steps)
        self.fields = tuple(fields.values())
        self.data_type = StructType(
            [
                StructField(name, extractor.data_type)
                for name, extractor in fields.items()
            ]
        )

    def value(self, element):
        return tuple([field.read(element) for field in self.fields])


class ArrayOf(Extractor):
    """Extracts an array by applying `item` to every match of the last step, in document order."""

    def __init__(self, *steps: str, item: Extractor):
        super().__init__(*steps[:-1])
        self.path, self.item = steps[-1], item
        self.data_type = ArrayType(item.data_type)

    def value(self, element):
        return [self.item.read(match) for match in element.findall(self.path)]


class RoutedArrays(Extractor):
    """Extracts a struct with one array per entry in `items`, each holding the matches of `path` routed to it.

    `routes` maps a match's `key` value to the names of its target arrays. Only those arrays' extractors run on it.
    """

    def __init__(
        self,
        path: str,
        key: Extractor,
        routes: Callable[[Hashable], Iterable[str]],
        **items: Extractor,
    ):
        super().__init__()
        self.path = path
        self.key = key
        self.routes = routes
        self.items = items
        self.data_type = StructType(
            [
                StructField(name, ArrayType(item.data_type))
                for name, item in items.items()
            ]
        )

    def value(self, element):
        arrays = {name: [] for name in self.items}
        for match in element.findall(self.path):
            for name in self.routes(self.key.read(match)):
                arrays[name].append(self.items[name].read(match))
        return tuple(arrays.values())


def _parse_xml_text(
    text: str | None, shape: Record, renamed: Mapping[str, str]
) -> tuple:
    if not text or not text.strip(_WHITE_SPACE):
        return EMPTY, None, None, None
    try:
        root = ElementTree.fromstring(text)
        for old_tag, new_tag in renamed.items():
            for element in root.iter(old_tag):
                element.tag = new_tag
        return READ, None, root.tag, shape.read(root)
    except ElementTree.ParseError as error:
        return MALFORMED, str(error), None, None
    except Exception as error:
        return FAILED, f"{type(error).__name__}: {error}", None, None


def _parse_xml_batches(
    texts: pa.Array, shape: Record, renamed: Mapping[str, str]
) -> Iterator[tuple[slice, list[tuple]]]:
    """Parse `texts` in size-limited chunks, yielding each chunk's slice and results."""
    results, char_count = [], 0
    for end, value in enumerate(texts, 1):
        text = value.as_py()
        results.append(_parse_xml_text(text, shape, renamed))
        char_count += len(text or "")
        if char_count >= _TEXT_BATCH_SIZE or end == len(texts):
            yield slice(end - len(results), end), results
            results, char_count = [], 0


def project_xml(
    rows: DataFrame, column: str, shape: Record, renamed: Mapping[str, str]
) -> DataFrame:
    """Replace an XML string column with `struct<outcome, error, root, content>`.

    Element tags are first mapped through `renamed`, then `shape` extracts `content` from the root element. A parse
    failure affects only that row's `outcome`. A task holds a few megabytes of text at a time, or a single document if
    that is larger (see `limit_arrow_batch_size`).
    """
    result_type = StructType(
        [StructField(name, StringType()) for name in ("outcome", "error", "root")]
    )
    result_type.add("content", shape.data_type)
    schema = StructType([field for field in rows.schema if field.name != column]).add(
        column, result_type
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_type = to_arrow_type(result_type)
        for batch in batches:
            for row_slice, results in _parse_xml_batches(batch[column], shape, renamed):
                yield batch[row_slice].drop_columns([column]).append_column(
                    column, pa.array(results, arrow_type)
                )

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(parse_batches, schema)
