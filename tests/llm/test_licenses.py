"""Tests for digest-based license detection. All copyright holders are fictional."""

import re
import textwrap

from bandwatch.llm.license_texts import ALL_RIGHTS_RESERVED, iter_license_texts
from bandwatch.llm.licenses import scan_licenses
from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

LICENSE_TEXTS = dict(reversed(list(iter_license_texts())))


def test_license_detection_ignores_formatting_and_requires_full_match(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    commented = textwrap.indent(textwrap.fill(mit, 47), " * ")
    british_spelling = mit.replace("sublicense", "sub-licence").replace(
        "and associated", "& associated"
    )
    bulleted = re.sub(r"(?m)^\d\.", "  *", bsd).replace("HOLDER OR", "OWNER OR")
    titled = f"MIT Licence\r\n\r\nCopyright (c) 2020 Example Org\r\n\r\n{british_spelling.upper()}"
    header = LICENSE_TEXTS["MPL-2.0"].replace("https", "http")
    cases = {
        titled: (["MIT"], True),
        f"/*\n * © 1999-2004 Sam Example\n{commented}\n */": (["MIT"], True),
        f"Copyright 2011 Example. All rights reserved.\n{bulleted}": (
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
            True,
        ),
        f"Some prose.\n\n{header}\n\nMore.": (["MPL-2.0"], False),
        "Prose.\nReleased under the MIT license\nLicensed under CC BY-SA 4.0.\nProse.": (
            ["CC-BY-SA-4.0", "MIT"],
            False,
        ),
        "# SPDX-License-Identifier: Apache-2.0\ncode()": (["Apache-2.0"], False),
        "long line\n" * 100_000
        + "This file is licenced under GPLv3": (["GPL-3.0"], False),
        mit + " It shall be used for good, not evil.": ([], False),
        mit.replace("without\nrestriction", "with\nrestriction"): ([], False),
        "It is not licensed under the MIT License.": ([], False),
        "Licensed under the Apache License, Version 2.1.": ([], False),
    } | dict.fromkeys(EDGE_CASE_TEXTS, ([], False))
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, enumerate(cases)))
    )
    assert [row[1:3] for row in collect_sorted_rows(result_df)] == list(cases.values())
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_executed_plan(result_df))


def test_each_known_text_matches_only_its_own_license(spark):
    names, texts = zip(*iter_license_texts(), strict=True)
    actual = collect_sorted_rows(scan_licenses(documents(spark, enumerate(texts))))
    for name, (_, licenses, is_license_text, _) in zip(names, actual, strict=True):
        assert is_license_text and {name} <= set(licenses) <= {
            name,
            ALL_RIGHTS_RESERVED,
        }


def test_custom_catalog_with_duplicate_rows_and_null_ids(unmerged):
    unmerged.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    entries = [
        ("Own", "Do as you like."),
        ("Own", "do as you like"),
        ("Bare", "--"),
        ("No", None),
    ]
    catalog_df = unmerged.createDataFrame(entries, "license STRING, text STRING")
    rows = [
        (None, "Do as\nyou like!"),
        (None, ""),
        (1, "DO AS YOU LIKE"),
        (1, "DO AS YOU LIKE"),
    ]
    result_df = scan_licenses(documents(unmerged, rows), catalog_df).drop(
        "canonical_sha256"
    )
    assert collect_sorted_rows(result_df) == [
        (None, [], False),
        (None, ["Own"], True),
        *[(1, ["Own"], True)] * 2,
    ]


def test_scan_licenses_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
