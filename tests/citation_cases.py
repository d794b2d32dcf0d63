"""Synthetic citation files and a DOM-based reference parser for validating the Spark jobs."""

import gzip
import re
import zlib
from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from citeloom.sources.tables import ARTICLE_COLUMNS

FILE_SCHEMA = "file_name string, landed_at timestamp, content binary"

_DEFAULT_RECORD_PARTS = {
    "issue": "<JournalIssue><Volume>12</Volume><Issue>3 Pt 1</Issue>"
    "<PubDate><Year>1991</Year><Month>Dec</Month></PubDate></JournalIssue>",
    "journal": "<ISSN>0000-0019</ISSN><Title>Journal of Examples</Title>",
    "title": "<ArticleTitle>Sleep and memory.</ArticleTitle>",
    "language": "<Language>eng</Language><Language>fre</Language>",
    "article": "",
    "citation": "",
    "status": "<PublicationStatus>ppublish</PublicationStatus>",
    "data": "",
}


def make_references_xml(*ids: str) -> str:
    template = "<Reference><ArticleIdList><ArticleId>{}</ArticleId></ArticleIdList></Reference>"
    return "".join(map(template.format, ids))


def make_record_xml(pmid: str, *cited_ids: str, **overrides: str) -> str:
    """Build a complete synthetic article record; keyword arguments override its default parts."""
    return (
        "<PubmedArticle><MedlineCitation><PMID Version='1'>{pmid}</PMID><Article>"
        "<Journal>{issue}{journal}</Journal>{title}{language}{article}</Article>{citation}"
        "</MedlineCitation><PubmedData>{status}<ReferenceList>{cited}</ReferenceList>{data}"
        "</PubmedData></PubmedArticle>"
    ).format(
        pmid=pmid,
        cited=make_references_xml(*cited_ids),
        **_DEFAULT_RECORD_PARTS | overrides,
    )


def make_deletion_xml(*pmids: str) -> str:
    return f"<DeleteCitation>{''.join(map('<PMID>{}</PMID>'.format, pmids))}</DeleteCitation>"


def make_gzipped_xml(*entries: str) -> bytes:
    prolog = '<?xml version="1.0"?><!DOCTYPE PubmedArticleSet SYSTEM "https://dtd.example/x.dtd">'
    return gzip.compress(
        f"{prolog}<PubmedArticleSet>{''.join(entries)}</PubmedArticleSet>".encode()
    )


def _find_all(node, path: str) -> list:
    matches = [node] if node else []
    for tag in path.split("/"):
        matches = [
            child
            for parent in matches
            for child in parent.childNodes
            if child.nodeName == tag
        ]
    return matches


def _find_first(node, path: str):
    return next(iter(_find_all(node, path)), None)


def _get_text_content(node) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_get_text_content, node.childNodes))


def _find_text(node, path: str) -> str | None:
    element = _find_first(node, path)
    return (_get_text_content(element) or None) if element else None


def _join_texts(node, separator: str, *paths: str) -> str | None:
    texts = [_find_text(node, path) for path in paths]
    return separator.join(texts) if all(texts) else None


def _parse_date(node) -> str:
    return _join_texts(node, "-", "Year", "Month", "Day") or ""


def _parse_issue(issue) -> tuple:
    if not issue:
        return None, None, None
    date_node = _find_first(issue, "PubDate")
    range_match = re.match(
        "([^ ]*) [^ -]*-([^ -]*)", _find_text(date_node, "MedlineDate") or ""
    )
    pub_date = _join_texts(date_node, "-", "Year", "Month") or (
        range_match and range_match.expand(r"\1-\2-01")
    )
    if not _join_texts(issue, "", "Volume", "Issue") or (date_node and not pub_date):
        return "0", "0", "1970-Jan-01"
    return _find_text(issue, "Volume"), _find_text(issue, "Issue"), pub_date


def _flatten_record(element) -> dict:
    citation = _find_first(element, "MedlineCitation")
    data = _find_first(element, "PubmedData")
    article = _find_first(citation, "Article")
    info = _find_first(citation, "MedlineJournalInfo")
    authors = _find_all(article, "AuthorList/Author")
    references = data.getElementsByTagName("Reference") if data else []
    headings = _find_all(citation, "MeshHeadingList/MeshHeading")
    list_fields = {
        ("author_list", "authors"): [
            _join_texts(author, " ", "ForeName", "LastName", "Initials")
            for author in authors
        ],
        ("heading_list", "mesh_headings"): [
            _find_text(h, "DescriptorName") for h in headings
        ],
        ("reference_list", "reference_ids"): [
            _find_text(reference, "ArticleIdList/ArticleId") for reference in references
        ],
    }
    row = {
        "pmid": _find_text(citation, "PMID"),
        "journal_title": _find_text(article, "Journal/Title"),
        "language": _find_text(article, "Language"),
        "medline_ta": _find_text(info, "MedlineTA") if info else "",
        "nlm_unique_id": _find_text(info, "NlmUniqueID") if info else "0",
        "publication_status": _find_text(data, "PublicationStatus"),
    }
    row["missing"] = [name for name, value in row.items() if value is None]
    for (list_column, text_column), items in list_fields.items():
        row[list_column] = list(filter(None, items))
        row[text_column] = ",".join(row[list_column]).strip(",")
    if not _find_first(article, "AuthorList"):
        row["author_list"] = row["authors"] = None
    issue = _parse_issue(_find_first(article, "Journal/JournalIssue"))
    return row | {
        **dict(zip(("journal_volume", "journal_issue", "journal_pub_date"), issue)),
        "date_completed": _parse_date(_find_first(citation, "DateCompleted")),
        "date_revised": _parse_date(_find_first(citation, "DateRevised")),
        "pubmed_pub_date": _parse_date(
            [None, *_find_all(data, "History/PubMedPubDate")][-1]
        ),
        "journal_issn": _find_text(article, "Journal/ISSN") or "0",
        "journal_iso_abbr": _find_text(article, "Journal/ISOAbbreviation") or "",
        "article_title": (_find_text(article, "ArticleTitle") or "").replace('"', ""),
        "pub_types": _find_text(article, "PublicationTypeList/PublicationType") or "",
        "country": _find_text(info, "Country") or "",
        "issn_linking": _find_text(info, "ISSNLinking") or "0",
        "article_id": _find_text(data, "ArticleIdList/ArticleId"),
    }


def parse_citation_file(file: dict) -> tuple[str, list[dict]]:
    """Return a file's parse status and its entries in order. Deletions have no ``missing`` key."""
    if not file["content"]:
        return "missing", []
    try:
        document = minidom.parseString(gzip.decompress(file["content"]))
    except (OSError, EOFError, zlib.error):
        return "bad_gzip", []
    except ExpatError:
        return "bad_xml", []
    entries = []
    for node in document.documentElement.childNodes:
        if node.nodeName == "PubmedArticle":
            entries.append(_flatten_record(node))
        elif node.nodeName == "DeleteCitation":
            entries += [
                {"pmid": _get_text_content(pmid)} for pmid in _find_all(node, "PMID")
            ]
    file_fields = file | {"source_file": file["file_name"].removesuffix(".xml.gz")}
    return "ok", [file_fields | entry for entry in entries]


def get_valid_records(files: list[dict]) -> list[dict]:
    return [
        entry
        for file in files
        for entry in parse_citation_file(file)[1]
        if entry.get("missing") == []
    ]


def get_current_records(files: list[dict]) -> list[dict]:
    latest = {}
    for file in sorted(files, key=lambda file: file["file_name"]):
        latest |= {
            entry["pmid"]: entry
            for entry in parse_citation_file(file)[1]
            if not entry.get("missing")
        }
    return [entry for entry in latest.values() if "missing" in entry]


def to_article_row(entry: dict) -> list:
    return [entry[name] for name in ("source_file", *ARTICLE_COLUMNS)]


def get_numeric_targets(entry: dict) -> list[str]:
    ref_ids = (ref_id.strip() for ref_id in entry["reference_ids"].split(","))
    return [ref_id for ref_id in ref_ids if ref_id.isascii() and ref_id.isdigit()]


def compute_expected_batch_ranks(timestamped_edges) -> list[tuple]:
    """Compute ``(batch_ms, node, rank)`` rows from ``(event_time, source, target)`` edges."""
    adjacency = defaultdict(set)
    ranks = defaultdict(float)
    for event_time, source, target in timestamped_edges:
        adjacency[(int(event_time.timestamp()) // 20 + 1) * 20_000, source].add(target)
    for (batch_ms, _), targets in adjacency.items():
        for node in targets:
            ranks[batch_ms, node] += 1 / len(targets)
    return [(*key, rank) for key, rank in ranks.items()]
