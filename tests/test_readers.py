"""Tests for reading feed files from disk, including deliberately malformed files."""

from __future__ import annotations

import codecs
import random

import pytest

from cardsieve.operators.file_catalog import build_file_catalog
from cardsieve.queries import files
from cardsieve.scratch import materialize
from cardsieve.sources import delimited as text_source
from cardsieve.sources.delimited import BLOCK_BYTES_SETTING, RECORD_BYTES_SETTING
from cardsieve.sources.landing import Landing
from cardsieve.sources.remote_files import resolve_filesystem
from tests.support.brute_ingest import ReferenceIngest
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.feed_files import delimited, workbook, workbook_from_xml

HEADER = b"date;passport\n"
UNREADABLE_ROWS = [None]


def read(spark, root, contents: dict[str, bytes], file_name: str) -> dict[str, list]:
    """Write each payload to its own folder as `file_name` and return the ordered, parsed rows by folder."""
    for folder, content in contents.items():
        (root / folder).mkdir(exist_ok=True)
        (root / folder / file_name).write_bytes(content)
    landing = Landing(spark, str(root))
    parsed_df = landing.read(build_file_catalog(landing.list_files())).select(
        "folder", "row_no", "cells"
    )
    rows_by_folder = {folder: [] for folder in contents}
    for folder, row_no, cells in sorted(to_tuples(parsed_df)):
        rows_by_folder[folder].append(cells)
        assert row_no == (0 if cells is None else len(rows_by_folder[folder]))
    return rows_by_folder


def test_parses_delimited_files(spark, tmp_path):
    cases = {
        "": (HEADER + b"1;007", [("1", "007")]),
        "reordered": (b"passport;note;date\n 2 ;x;1\n", [("1", " 2 ")]),
        "marked": (codecs.BOM_UTF8 + b"date;passport\r\n1;2\r\n", [("1", "2")]),
        "gaps": (b"\n\r\n" + HEADER + b"\n1\n;\n", [("1", None), (None, None)]),
        "quoted": (HEADER + b'"a;""b""";""\n5" x;y', [('a;"b"', None), ('5" x', "y")]),
        "wrapped": (HEADER + b'"a\n\nb";c\r\nd;e', [("a\n\nb", "c"), ("d", "e")]),
        "header only": (HEADER, []),
        "empty": (b"", UNREADABLE_ROWS),
        "not utf-8": (HEADER + b"1;2\n\xe9;3", UNREADABLE_ROWS),
        "commas": (b"date,passport\n1,2", UNREADABLE_ROWS),
        "too wide": (HEADER + b"1;2\n1;2;", UNREADABLE_ROWS),
        "open quote": (HEADER + b'1;2\n"1;2\n3;4\n', UNREADABLE_ROWS),
    }
    contents = {folder: content for folder, (content, _) in cases.items()}
    actual = read(spark, tmp_path, contents, "passport_blacklist_01032021.csv")
    assert actual == {folder: rows for folder, (_, rows) in cases.items()}


def test_preserves_row_order_when_file_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(7)
    session.conf.set(BLOCK_BYTES_SETTING, "50")
    rows_by_folder = {
        folder: [(str(n), "".join(rng.choices(alphabet, k=6))) for n in range(600)]
        for folder, alphabet in (("plain", 'aя ;"'), ("wrapped", 'aя ;"\n'))
    }
    contents = {
        folder: HEADER + delimited(rows) for folder, rows in rows_by_folder.items()
    }
    contents["bad end"] = contents["plain"] + b"\xff"
    actual = read(session, tmp_path, contents, "passport_blacklist_01032021.txt")
    assert actual == rows_by_folder | {"bad end": UNREADABLE_ROWS}


def test_oversized_record_marks_only_its_file_unreadable(spark, tmp_path, monkeypatch):
    session, materialized_dfs = spark.newSession(), []
    session.conf.set(BLOCK_BYTES_SETTING, "500")
    session.conf.set(RECORD_BYTES_SETTING, "2000")
    monkeypatch.setattr(
        text_source,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    contents = {
        "plain": HEADER + 5000 * b"1;2\n",
        "long": HEADER + b"1;" + 1900 * b"x",
        "wrapped": HEADER + b'1;"' + 900 * b"x\n" + b'"',
        "stray quotes": HEADER + b'"1;2\n' + 600 * b"1;2\n" + b'1";2\n',
        "no line ends": HEADER + 3000 * b"x",
    }
    assert read(session, tmp_path, contents, "passport_blacklist_01032021.txt") == {
        "plain": 5000 * [("1", "2")],
        "long": [("1", 1900 * "x")],
        "wrapped": [("1", 900 * "x\n")],
        "stray quotes": UNREADABLE_ROWS,
        "no line ends": UNREADABLE_ROWS,
    }
    assert (
        sum(df.where("folder = 'plain'").count() for df in materialized_dfs)
        == len(contents["plain"]) // 500 + 1
    )


def test_resolve_filesystem_uses_session_config_and_rejects_unknown_schemes(spark):
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "store.example.org")
    session.conf.set("fs.s3a.bucket.inbox.endpoint.region", "north")
    fs_factory, path = resolve_filesystem(session, "s3a://inbox/landing")
    assert (fs_factory.keywords, path) == (
        {"endpoint_override": "store.example.org", "region": "north"},
        "inbox/landing",
    )
    with pytest.raises(ValueError, match="ftp"):
        resolve_filesystem(session, "ftp://store.example.org/landing")


def test_parses_workbooks(spark, tmp_path):
    header = ["passport", "note", "date"]
    shared_strings_xml = "<si><t>date</t></si><si><r><t>pass</t></r><r><rPr><b/></rPr><t>port</t></r></si>"
    rows_without_refs = '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>' * 2
    cases = {
        "shared": (workbook([header, ["007", None, " x "]]), [(" x ", "007")]),
        "inline": (workbook([header, ["<&>", "y"]], shared=False), [(None, "<&>")]),
        "numbers": (
            workbook([header, [1234, None, 44256.9]]),
            [("2021-03-01", "1234")],
        ),
        "blank rows": (workbook([header, [], [""], [None, "y"]]), [(None, None)]),
        "runs": (
            workbook_from_xml(rows_without_refs, shared_strings_xml),
            [("date", "passport")],
        ),
        "header only": (workbook([header]), []),
        "no column": (workbook([header[:2], ["1", "2"]]), UNREADABLE_ROWS),
        "bad xml": (
            workbook_from_xml(rows_without_refs + "<row>", shared_strings_xml),
            UNREADABLE_ROWS,
        ),
        "cut off": (workbook([header])[:500], UNREADABLE_ROWS),
        "empty": (b"", UNREADABLE_ROWS),
    }
    contents = {folder: content for folder, (content, _) in cases.items()}
    actual = read(spark, tmp_path, contents, "passport_blacklist_01032021.xlsx")
    assert actual == {folder: rows for folder, (_, rows) in cases.items()}


@pytest.mark.parametrize("dataset", ["bank_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("query", [files.read_delimited_files, files.read_workbooks])
def test_readers_match_reference_implementation(request, spark, dataset, query):
    data_dir = request.getfixturevalue(dataset)
    expected = ReferenceIngest(data_dir).file_rows(
        workbooks=query is files.read_workbooks
    )
    assert_same_rows(query(spark, data_dir), expected)
