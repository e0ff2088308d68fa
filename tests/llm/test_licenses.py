"""Tests for license detection and inheritance, using synthetic files and notices."""

from __future__ import annotations

import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from propensity.llm.license_templates import ALL_RIGHTS_RESERVED, HEADERS
from propensity.llm.licenses import scan_licenses
from propensity.sources.tables import local_table, read_table
from tests.llm.support import edge_case_texts, prose, with_conflicting_columns
from tests.support import column, physical_plan, collect_records, read_table_records

FILES_SCHEMA = "doc_id long, path string, text string"
LICENSE_TEXTS_DIR = Path(__file__).parents[2] / "propensity" / "llm" / "license_texts"


def unabridged(name):
    return (LICENSE_TEXTS_DIR / f"{name}.txt").read_text(encoding="utf-8")


def test_detects_notices_and_wrapped_headers_anywhere_in_text(spark):
    def make_source_file(header):
        lines = [
            "Copyright 2020 Nobody. All rights reserved.",
            "",
            *textwrap.wrap(header, 76),
        ]
        return "".join(f"# {line}\n" for line in lines) + "import os\n"

    long_text = prose(1, 30_000)
    expected = {make_source_file(header): name for name, header in HEADERS.items()} | {
        f"{long_text} Licenced under the Apache Licence, Version 2.0. {prose(2)}": "Apache-2.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "This code is released under the GNU General Public License, version 2.": "GPL-2.0",
        "Text is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "All rights reserved.\nMIT License": "MIT",
        "Copyright 2020 Nobody. All Rights Reserved.": ALL_RIGHTS_RESERVED,
        "You need a driving license to use the software of this car.": None,
        "They studied human rights at MIT.": None,
    }
    expected |= dict.fromkeys(edge_case_texts())
    files_df = local_table(
        spark, [(i, f"{i}.py", text) for i, text in enumerate(expected)], FILES_SCHEMA
    )
    actual = collect_records(scan_licenses(files_df).orderBy("doc_id"))
    assert column(actual, "license") == list(expected.values())


@pytest.mark.parametrize("is_large", [False, True])
def test_inherits_from_nearest_recognised_license_file(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    cases = [
        ("LICENSE", HEADERS["MIT"], "MIT", "LICENSE"),
        ("main.py", None, "MIT", "LICENSE"),
        ("main.py", None, "MIT", "LICENSE"),
        ("lib/COPYING", HEADERS["GPL-3.0"], "GPL-3.0", "lib/COPYING"),
        ("lib/Licence.md", HEADERS["ISC"], "ISC", "lib/Licence.md"),
        ("lib/deep/er/a.py", "", "GPL-3.0", "lib/COPYING"),
        ("/lib//b.py", "", "GPL-3.0", "lib/COPYING"),
        ("lib/own.py", HEADERS["MPL-2.0"], "MPL-2.0", "lib/own.py"),
        ("lib/odd/LICENSE", "Ask Nobody.", "GPL-3.0", "lib/COPYING"),
        ("library/license.py", "ISC License", "ISC", "library/license.py"),
        ("library/c.py", "", "MIT", "LICENSE"),
        (None, "", None, None),
        (None, "MIT License", "MIT", None),
    ]
    files_df = local_table(
        spark, [(None, path, text) for path, text, _, _ in cases], FILES_SCHEMA
    )
    result_df = scan_licenses(
        with_conflicting_columns(files_df, "license", "own", "similarity")
    )
    assert Counter(
        map(tuple, result_df.select("path", "license", "found_in").collect())
    ) == Counter((path, name, found_in) for path, _, name, found_in in cases)
    assert not any(
        slow_op in physical_plan(result_df)
        for slow_op in ("Python", "NestedLoop", "Cartesian")
    )


def test_full_text_license_applies_to_itself_and_its_directory_tree(spark):
    names = [path.stem for path in LICENSE_TEXTS_DIR.iterdir()]
    assert {"GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= set(names)
    cases = [("LICENSE", HEADERS["MIT"], "MIT", "LICENSE")]
    for name in names:
        top_path = f"{name}/COPYING"
        nested_path = f"{name}/rewrapped/LICENSE.md"
        rewrapped = f"Copyright 2020 Nobody.\n\n{textwrap.fill(unabridged(name), 60)}"
        cases += [
            (top_path, unabridged(name), name, top_path),
            (f"{name}/src/deep/a.py", "import os", name, top_path),
            (nested_path, rewrapped, name, nested_path),
        ]
    files_df = local_table(
        spark, [(None, path, text) for path, text, _, _ in cases], FILES_SCHEMA
    )
    actual = collect_records(scan_licenses(files_df))
    assert {row["path"]: (row["license"], row["found_in"]) for row in actual} == {
        path: (name, found_in) for path, _, name, found_in in cases
    }
    assert min(column(actual, "similarity")) > 0.9


def test_distinguishes_license_variants_with_overlapping_text(spark):
    # The retitled texts are synthetic test data, not the real licenses.
    gpl, cc_by, cc_by_sa = map(unabridged, ("GPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0"))
    affero = gpl.replace("GNU General", "GNU Affero General")
    texts = {
        "AGPL-3.0": affero.replace(
            "13. Use", "13. Remote Network Interaction; Use"
        ).replace(
            "  14. Revised",
            "Your modified version must prominently offer all users interacting with it remotely "
            "through a computer network (if your version supports such interaction) an "
            "opportunity to receive the Corresponding Source.\n\n  14. Revised",
        ),
        "CC-BY-ND-4.0": cc_by.replace(
            "Attribution 4.0", "Attribution-NoDerivatives 4.0"
        ).replace(
            "produce, reproduce, and Share", "produce and reproduce, but not Share,"
        ),
        "LGPL-3.0": unabridged("LGPL-3.0") + gpl,
    }
    for name, text, title in (
        ("CC-BY-NC-4.0", cc_by, " 4.0"),
        ("CC-BY-NC-SA-4.0", cc_by_sa, "-Share"),
    ):
        texts[name] = text.replace(
            f"Attribution{title}", f"Attribution-NonCommercial{title}"
        ) + ("NonCommercial means not primarily intended for commercial advantage.")
    files_df = local_table(
        spark, [(None, f"{name}/LICENSE", t) for name, t in texts.items()], FILES_SCHEMA
    )
    actual = dict(scan_licenses(files_df).select("path", "license").collect())
    assert actual == {f"{name}/LICENSE": name for name in texts}


def test_detects_sample_notices_without_false_positives(spark, sample_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "MIT License": "MIT",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
    }
    files_df = read_table(spark, sample_dir, "documents").withColumn(
        "path", col("source")
    )
    actual = dict(scan_licenses(files_df).select("doc_id", "license").collect())
    for row in read_table_records(sample_dir, "documents"):
        candidates = [
            name
            for phrase, name in license_by_phrase.items()
            if phrase in (row["text"] or "")
        ]
        assert actual[row["doc_id"]] in (candidates or [None])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(local_table(spark, [], FILES_SCHEMA)).collect() == []
