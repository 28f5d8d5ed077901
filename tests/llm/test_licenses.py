"""Tests for license detection: text normalisation, its limits, and notices in the sample data."""

import textwrap
from pathlib import Path

import pytest

from hazecast.llm import queries
from hazecast.llm.license_texts import (
    FULL_TEXT_DIGESTS,
    MIT,
    LICENSE_TEXTS,
    read_catalog,
    build_default_catalog,
)
from hazecast.llm.licenses import scan_licenses
from hazecast.session import create_small_df
from tests.llm import corpus

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matches_reformatted_licenses_but_not_altered_terms(spark):
    # The copyright holders are fictional.
    commented_mit = textwrap.indent(textwrap.fill(MIT.replace('"', "“"), 33), " * ")
    bsd_variant = LICENSE_TEXTS["BSD-3-Clause"].replace("HOLDER OR", "\nOWNER OR")
    cases = [
        (MIT, "MIT", ["MIT"]),
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 X\r\n{MIT.upper()}",
            "MIT",
            ["MIT"],
        ),
        (f"/*\n * © Some Body\n{commented_mit}\n */", "MIT", ["MIT"]),
        (
            MIT.replace("above copyright notice and", "above\ncopyright notice &"),
            "MIT",
            ["MIT"],
        ),
        (
            f"Copyright 2031 X\nAll rights reserved.\n{bsd_variant}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (MIT.replace("free of charge", "for a fee"), None, []),
        (f"{MIT} Not for resale.", None, []),
        (
            f"hi\n\n{LICENSE_TEXTS['MPL-2.0']}\n\n# SPDX-License-Identifier: ISC",
            None,
            ["ISC", "MPL-2.0"],
        ),
        (f"{corpus.prose(30_000, 0)}\nRELEASED!! under the MIT licence", None, ["MIT"]),
        ("This is not released under the MIT License.", None, []),
        ("Copyright 2031 Nobody\n***", None, []),
        ("", None, []),
        (None, None, []),
    ]
    result_df = scan_licenses(
        corpus.documents(spark, [c[0] for c in cases]), build_default_catalog(spark)
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert (
        sorted(result_df.select("doc_id", "text_license", "licenses").collect())
        == expected
    )


@pytest.mark.parametrize(
    "data", ["larger_sample_dir", "odd_corpus_dir", "empty_corpus_dir"]
)
def test_license_scan_returns_exactly_the_expected_notices(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = {
        doc_id: sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
        for doc_id, text in corpus.read_texts(data_dir).items()
    }
    assert (
        corpus.collect_by_doc_id(queries.license_scan(spark, data_dir), "licenses")
        == expected
    )


def test_shuffle_join_handles_nulls_duplicates_and_conflicting_columns(shuffling_spark):
    entries = [
        ("B", "open", "Do it."),
        ("A", None, "do it"),
        ("C", "open", None),
        (None, "", "no"),
    ]
    catalog_df = create_small_df(
        shuffling_spark, entries * 2, "license string, terms string, text string"
    )
    rows = [(1, "DO IT"), (1, "do, it"), (None, "no\ndo it\ndo it"), (2, None)]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(shuffling_spark, rows), "digest", "licenses", "scope"
    )
    actual = {
        row.doc_id: row[2:] for row in scan_licenses(docs_df, catalog_df).collect()
    }
    licenses_and_terms = (["A", "B"], ["open"])
    assert actual == {
        1: ("A", *licenses_and_terms),
        None: (None, *licenses_and_terms),
        2: (None, [], []),
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="This system ships no licence texts."
)
def test_detects_long_licenses_verbatim_reformatted_and_without_appendix(spark):
    cases = []
    for license_id in FULL_TEXT_DIGESTS:
        file_name = license_id.removesuffix(".0") if "GPL" in license_id else license_id
        text = (SYSTEM_LICENSES / file_name).read_text()
        terms_only = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(
            text.replace("icense", "icence").replace("; ", ";\n"), "# "
        )
        altered = text.replace(" not ", " ", 1)
        cases += [
            (text, license_id),
            (terms_only, license_id),
            (commented, license_id),
            (altered, None),
        ]
    texts, expected_licenses = zip(*cases)
    result_df = scan_licenses(
        corpus.documents(spark, texts), build_default_catalog(spark)
    )
    assert corpus.collect_by_doc_id(result_df, "text_license") == dict(
        enumerate(expected_licenses)
    )


def test_catalog_can_be_extended_from_directory(spark, tmp_path):
    # These licenses are fictional test data.
    (tmp_path / "Tea-1.0.txt").write_text("Copyright 2031 X\n\nUse it,\nbut bring tea.")
    (tmp_path / "Cake").write_text("Use it, but bring cake.")
    (tmp_path / "Blank.txt").write_text("\n")
    catalog_df = build_default_catalog(spark).union(
        read_catalog(spark, str(tmp_path), "edible")
    )
    docs_df = corpus.documents(
        spark, ["USE IT BUT BRING TEA", "use it; but bring cake", MIT, ""]
    )
    result_df = (
        scan_licenses(docs_df, catalog_df)
        .orderBy("doc_id")
        .select("text_license", "terms")
    )
    expected = [
        ("Tea-1.0", ["edible"]),
        ("Cake", ["edible"]),
        ("MIT", ["permissive"]),
        (None, []),
    ]
    assert result_df.collect() == expected
