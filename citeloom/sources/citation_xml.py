"""Read gzipped citation XML using a declared schema, with all leaf values as strings.

Spark's XML source cannot decompress a binary column, emits the records that precede an error in a
corrupt file, and drops both the text around inline markup and reference lists nested deeper than
its schema. Each file is therefore decompressed and parsed in ``mapInArrow``. This step only
extracts text: validation, defaults and formatting are Spark expressions in
``citeloom.operators.articles``.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from citeloom.functions.links import DATA_SUFFIX, scanned_file_name
from citeloom.operators.joins import collect_distinct_if_small, filter_by_keys
from citeloom.sources.tables import SCHEMAS
from citeloom.storage import (
    find_existing_children,
    listing_by_cores,
    literal_path,
    create_local_df,
)

FILE = "file"
RECORD = "record"
DELETION = "deletion"
STATUS_OK = "ok"

_RECORD_TAG = "PubmedArticle"
_DELETION_TAG = "DeleteCitation"
_ENTRY_TAGS = {_RECORD_TAG, _DELETION_TAG, "PubmedBookArticle"}
_READ_BUFFER_BYTES = 1 << 20
_ENTRIES_PER_BATCH = 2_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_ElementParser = Callable[[Element], object]


def _xml_field(name: str, path: str, data_type: DataType | None = None) -> StructField:
    return StructField(name, data_type or StringType(), metadata={"path": path})


def _struct(*fields: StructField) -> StructType:
    return StructType(list(fields))


_DATE_SCHEMA = _struct(
    _xml_field("year", "Year"), _xml_field("month", "Month"), _xml_field("day", "Day")
)
_ISSUE_DATE_SCHEMA = _struct(
    _xml_field("year", "Year"),
    _xml_field("month", "Month"),
    _xml_field("free_text", "MedlineDate"),
)
_ISSUE_SCHEMA = _struct(
    _xml_field("volume", "Volume"),
    _xml_field("number", "Issue"),
    _xml_field("date", "PubDate", _ISSUE_DATE_SCHEMA),
)
_JOURNAL_SCHEMA = _struct(
    _xml_field("issn", "ISSN"),
    _xml_field("title", "Title"),
    _xml_field("iso_abbr", "ISOAbbreviation"),
)
_JOURNAL_INFO_SCHEMA = _struct(
    _xml_field("country", "Country"),
    _xml_field("medline_ta", "MedlineTA"),
    _xml_field("nlm_unique_id", "NlmUniqueID"),
    _xml_field("issn_linking", "ISSNLinking"),
)
_AUTHOR_SCHEMA = _struct(
    _xml_field("fore", "ForeName"),
    _xml_field("last", "LastName"),
    _xml_field("initials", "Initials"),
)
_ARTICLE_PATH = "MedlineCitation/Article"

# Each field declares the path of its source XML element. Array fields collect all matches in
# document order; other types use the first match. Missing or empty text becomes null.
RECORD_SCHEMA = _struct(
    _xml_field("pmid", "MedlineCitation/PMID"),
    _xml_field("completed", "MedlineCitation/DateCompleted", _DATE_SCHEMA),
    _xml_field("revised", "MedlineCitation/DateRevised", _DATE_SCHEMA),
    _xml_field("journal", f"{_ARTICLE_PATH}/Journal", _JOURNAL_SCHEMA),
    _xml_field("issue", f"{_ARTICLE_PATH}/Journal/JournalIssue", _ISSUE_SCHEMA),
    _xml_field("title", f"{_ARTICLE_PATH}/ArticleTitle"),
    _xml_field(
        "byline",
        f"{_ARTICLE_PATH}/AuthorList",
        _struct(_xml_field("authors", "Author", ArrayType(_AUTHOR_SCHEMA))),
    ),
    _xml_field("language", f"{_ARTICLE_PATH}/Language"),
    _xml_field("pub_type", f"{_ARTICLE_PATH}/PublicationTypeList/PublicationType"),
    _xml_field(
        "journal_info", "MedlineCitation/MedlineJournalInfo", _JOURNAL_INFO_SCHEMA
    ),
    _xml_field(
        "headings",
        "MedlineCitation/MeshHeadingList/MeshHeading",
        ArrayType(_struct(_xml_field("descriptor", "DescriptorName"))),
    ),
    _xml_field("history", "PubmedData/History/PubMedPubDate", ArrayType(_DATE_SCHEMA)),
    _xml_field("publication_status", "PubmedData/PublicationStatus"),
    _xml_field("article_id", "PubmedData/ArticleIdList/ArticleId"),
    _xml_field(
        "references",
        "PubmedData/ReferenceList//Reference",
        ArrayType(_struct(_xml_field("first_id", "ArticleIdList/ArticleId"))),
    ),
)


def read_citation_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data files in a folder as ``(file_name, landed_at, content)``."""
    return _load_binary_files(spark.read, folder)


def read_named_files(folder: str, file_names_df: DataFrame) -> DataFrame:
    """Read the citation files matching the given ``file_name`` rows.

    Avoids listing the whole folder when only a few files are requested.
    """
    spark = file_names_df.sparkSession
    file_names = collect_distinct_if_small(file_names_df)
    if file_names is None:
        return filter_by_keys(
            read_citation_files(spark, folder), file_names_df, "file_name"
        )
    if paths := find_existing_children(spark, folder, file_names):
        with listing_by_cores(spark):
            return _load_binary_files(spark.read, list(map(literal_path, paths)))
    return create_local_df(spark, [], SCHEMAS["citation_files"])


def stream_citation_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they land in a folder, with the same schema as ``read_citation_files``."""
    return _load_binary_files(spark.readStream, folder)


def _load_binary_files(reader, paths: str | list[str]) -> DataFrame:
    binary_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # Take the file name from the metadata column so that filters on it prune files before reading.
    return binary_reader.load(paths, pathGlobFilter=f"*{DATA_SUFFIX}").select(
        scanned_file_name().alias("file_name"),
        col("modificationTime").alias("landed_at"),
        "content",
    )


def read_entries(files_df: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Parse ``(file_name, content)`` rows into ``FILE``, ``RECORD`` and ``DELETION`` entries.

    Every file produces one ``FILE`` entry with its ``status``. A valid file also produces one
    ``RECORD`` per citation, with the requested ``fields`` of ``RECORD_SCHEMA``, and one
    ``DELETION`` per deleted ``pmid``; ``position`` preserves their document order. The XML is
    parsed incrementally rather than loaded as a full tree. Only the extracted values are buffered
    until the whole file is known to be valid, and they are about the size of the compressed file.
    """
    selected_fields = {"pmid", *(RECORD_SCHEMA.names if fields is None else fields)}
    record_schema = _struct(
        *(field for field in RECORD_SCHEMA if field.name in selected_fields)
    )
    schema = _struct(
        StructField("file_name", StringType()),
        StructField("kind", StringType()),
        StructField("status", StringType()),
        StructField("position", LongType()),
        *(
            StructField(field.name, _strip_path_metadata(field.dataType))
            for field in record_schema
        ),
    )
    arrow_schema = to_arrow_schema(schema)
    parse_record = _make_element_parser(record_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                indexed_entries = enumerate(
                    _parse_file_entries(content.as_py(), parse_record)
                )
                entries = (
                    {"file_name": name, "position": i, **entry}
                    for i, entry in indexed_entries
                )
                chunks = batched(entries, _ENTRIES_PER_BATCH)
                buffered = [
                    pa.RecordBatch.from_pylist(chunk, arrow_schema) for chunk in chunks
                ]
                status_row = buffered[-1][-1:]
                yield from (
                    buffered
                    if status_row["status"][0].as_py() == STATUS_OK
                    else [status_row]
                )

    return files_df.select("file_name", "content").mapInArrow(parse_batches, schema)


def _strip_path_metadata(data_type: DataType) -> DataType:
    """Recursively remove the XML path metadata, which is only needed for parsing."""
    if isinstance(data_type, StructType):
        return _struct(
            *(
                StructField(field.name, _strip_path_metadata(field.dataType))
                for field in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strip_path_metadata(data_type.elementType))
    return data_type


def _parse_file_entries(
    content: bytes | None, parse_record: _ElementParser
) -> Iterator[dict]:
    """Yield a file's entries up to the first error, followed by its status entry.

    Gzip errors take precedence over XML errors.
    """
    status = "missing"
    if content:
        try:
            with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
                status = yield from _parse_xml_stream(stream, parse_record)
                while stream.read(_READ_BUFFER_BYTES):
                    pass
        except (OSError, EOFError, zlib.error):
            status = "bad_gzip"
    yield {"kind": FILE, "status": status, "position": None}


def _parse_xml_stream(
    stream: io.IOBase, parse_record: _ElementParser
) -> Generator[dict, None, str]:
    try:
        for _, element in ElementTree.iterparse(stream):
            if element.tag not in _ENTRY_TAGS:
                continue
            if element.tag == _RECORD_TAG:
                yield {"kind": RECORD, **parse_record(element)}
            elif element.tag == _DELETION_TAG:
                yield from (
                    {"kind": DELETION, "pmid": _extract_text(e)}
                    for e in element.iter("PMID")
                )
            element.clear()
    except (ElementTree.ParseError, LookupError, ValueError):
        # The parser raises LookupError or ValueError for unsupported encodings.
        return "bad_xml"
    return STATUS_OK


def _extract_text(element: Element) -> str | None:
    return ("".join(element.itertext()) if len(element) else element.text) or None


def _make_element_parser(data_type: DataType) -> _ElementParser:
    """Build a parser that converts an XML element to a value of ``data_type``."""
    if not isinstance(data_type, StructType):
        return _extract_text
    field_parsers = [(field.name, _make_field_parser(field)) for field in data_type]
    return lambda element: {name: parse(element) for name, parse in field_parsers}


def _make_field_parser(field: StructField) -> _ElementParser:
    path = field.metadata["path"]
    if isinstance(field.dataType, ArrayType):
        parse_item = _make_element_parser(field.dataType.elementType)
        return lambda parent: [parse_item(element) for element in parent.findall(path)]
    tags = path.split("/")
    parse = _make_element_parser(field.dataType)

    def parse_first_match(element: Element):
        for tag in tags:
            if (element := element.find(tag)) is None:
                return None
        return parse(element)

    return parse_first_match
