import math
import re
import textwrap
from collections import Counter
from importlib import resources

import pytest

from tests.llm.corpora import as_multiset
from twintext.llm.license_templates import PROPRIETARY, TEXTS
from twintext.llm.licenses import scan_licenses
from twintext.runtime import create_local_dataframe

FILE_SCHEMA = "path string, text string"


def make_commented_source(text, comment_prefix):
    return (
        textwrap.indent(textwrap.fill(text, 70), f"{comment_prefix} ")
        + "\nrun(everything)\n"
    )


def read_license_text(name):
    return (resources.files("twintext.llm") / f"license_texts/{name}.txt").read_text(
        "utf-8"
    )


def detect_licenses(spark, texts):
    scanned = scan_licenses(create_local_dataframe(spark, texts.items(), FILE_SCHEMA))
    return {row.path: row.license for row in scanned.collect()}


# Synthetic source tree: (path, text, expected license, license file it is inherited from).
COPYRIGHT_NOTICE = "Copyright (c) 2031 Example Widgets.\nAll rights reserved.\n"
FILE_TREE_CASES = [
    ("a/LICENSE", COPYRIGHT_NOTICE + TEXTS["MIT"], "MIT", None),
    ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
    ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
    ("./a//x/y/z/deep.c", None, "MIT", "a/LICENSE"),
    ("a/license.py", "she lost her driving licence on a rainy day", "MIT", "a/LICENSE"),
    ("a/own.py", make_commented_source(TEXTS["GPL-3.0"], "#"), "GPL-3.0", None),
    ("a/lesser.go", make_commented_source(TEXTS["LGPL-2.1"], "//"), "LGPL-2.1", None),
    (
        "a/own.java",
        f"/* {COPYRIGHT_NOTICE}{TEXTS['Apache-2.0']} */ class A {{}}",
        "Apache-2.0",
        None,
    ),
    ("a/tag.rs", "// SPDX-License-Identifier: MPL-2.0\nfn main() {}", "MPL-2.0", None),
    (
        "a/long.md",
        "# heading\n" * 30_000 + "Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        None,
    ),
    ("a/closed.txt", "Some prose.\nAll rights reserved.", PROPRIETARY, None),
    (
        "a/lib/COPYING.txt",
        COPYRIGHT_NOTICE + TEXTS["BSD-3-Clause"],
        "BSD-3-Clause",
        None,
    ),
    ("a/lib/x/util.c", "", "BSD-3-Clause", "a/lib/COPYING.txt"),
    ("a/library/util.c", "", "MIT", "a/LICENSE"),
    ("a/odd/Licence.md", "Ask our lawyers first.", "NOASSERTION", None),
    ("a/odd/file", "x", "NOASSERTION", "a/odd/Licence.md"),
    ("dual/LICENSE-MIT", TEXTS["MIT"], "MIT", None),
    ("dual/LICENSE-ISC", TEXTS["ISC"], "ISC", None),
    ("dual/file", "x", "ISC", "dual/LICENSE-ISC"),
    ("ab/file", "x", None, None),
    (None, "x", None, None),
    (None, "Released under the MIT Licence.", "MIT", None),
]


def test_uses_inline_notice_or_nearest_license_file(spark):
    rows = [(path, text, "mine", "mine") for path, text, *_ in FILE_TREE_CASES]
    scanned = scan_licenses(
        create_local_dataframe(
            spark, rows, f"{FILE_SCHEMA}, license string, directory string"
        )
    )
    expected = Counter(
        (path, name, name and (source or path), name and source is not None, "mine")
        for path, _, name, source in FILE_TREE_CASES
    )
    columns = "path", "license", "license_path", "inherited", "directory"
    assert as_multiset(scanned.select(*columns)) == expected


def test_full_license_texts_are_detected_and_inherited(spark):
    names = "GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 CC0-1.0 Apache-2.0 MPL-2.0 CC-BY-SA-4.0"
    texts = {
        "LGPL-3.0/both/COPYING": read_license_text("GPL-3.0")
        + read_license_text("LGPL-3.0")
    }
    for name in names.split():
        terms = read_license_text(name).partition("END OF TERMS AND CONDITIONS")[0]
        texts[f"{name}/COPYING"] = read_license_text(name)
        texts[f"{name}/src/main.c"] = "int main;"
        texts[f"{name}/edited/LICENSE"] = COPYRIGHT_NOTICE + textwrap.fill(terms, 60)
    assert detect_licenses(spark, texts) == {
        path: path.partition("/")[0] for path in texts
    }


def test_single_line_match_classifies_license_file_only_for_short_notices(spark):
    # These license terms and names are synthetic test data.
    terms = "".join(f"The licensee pays {i} shells a moon.\n" for i in range(40))
    texts = {
        "long/LICENSE": f"{COPYRIGHT_NOTICE}\n{terms}This is not the\nGNU General Public License, version 3.",
        "short/LICENSE": "Released under the MIT License.\n\n"
        + "Thanks to Kim Example.\n" * 99,
    }
    assert detect_licenses(spark, texts) == {
        "long/LICENSE": "NOASSERTION",
        "short/LICENSE": "MIT",
    }


def test_detects_line_wrapped_header_anywhere_in_file(spark):
    code = "".join(f"step_{i} = advance({i})\n" for i in range(80))
    texts = {}
    for name in (
        "MIT",
        "ISC",
        "GPL-2.0",
        "LGPL-2.1",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "MPL-2.0",
    ):
        clauses = re.split(r"(?<=\.) (?=[A-Z])", TEXTS[name])
        header = (
            COPYRIGHT_NOTICE
            + "\n\n".join(textwrap.fill(clause, 60) for clause in clauses)
            + "\n"
        )
        commented_header = textwrap.indent(header, "# ")
        texts[f"{name}/a.php"] = (
            f"<?php\n/*\n{textwrap.indent(header, ' * ')} */\n{code}"
        )
        texts[f"{name}/a.js"] = f"#!/usr/bin/env node\n/* {header} */\n{code}"
        texts[f"{name}/a.c"] = f"/* Widgets */\n{code}/* {header} */{code}".replace(
            "\n", "\r\n"
        )
        texts[f"{name}/a.sh"] = f"ls /*\n{code}{commented_header}{code}"
        texts[f"{name}/a.md"] = "Widgets spin. " * 99 + header + "They also hum. " * 99
    texts["LGPL-3.0/docs/terms.txt"] = read_license_text("LGPL-3.0")
    assert detect_licenses(spark, texts) == {
        path: path.partition("/")[0] for path in texts
    }


def test_detects_notice_on_same_line_as_other_text(spark):
    prose = "Our widgets spin quickly on rainy days and hum a quiet tune when nobody is watching. "
    rights_reserved = f"{prose}All rights reserved. "
    cases = {
        "LICENSE": (TEXTS["ISC"], "ISC"),
        "open": (f"{prose}Released under the MIT License. {prose}", "MIT"),
        "closed": (rights_reserved + prose, PROPRIETARY),
        "granted": (f"{rights_reserved}Licensed under GPL v2.", "GPL-2.0"),
        "referred": (f"{rights_reserved}See the LICENSE file.", "ISC"),
    }
    actual = detect_licenses(spark, {path: text for path, (text, _) in cases.items()})
    assert actual == {path: name for path, (_, name) in cases.items()}


def test_cosine_matches_manual_calculation_and_root_license_is_inherited(
    spark_without_broadcast,
):
    spark = spark_without_broadcast
    templates = create_local_dataframe(
        spark, [("X", "a b"), ("Y", "a")], "license string, text string"
    )
    files = create_local_dataframe(
        spark, [("LICENSE", "a b b"), ("d/file", "")], FILE_SCHEMA
    )
    shared_idf, unique_idf, unseen_idf = (
        1 + math.log(3 / (1 + n_licenses)) for n_licenses in (2, 1, 0)
    )
    template = [shared_idf, unique_idf, unique_idf, 0]
    passage = [shared_idf, unique_idf * (1 + math.log(2)), unique_idf, unseen_idf]
    dot_product = sum(x * y for x, y in zip(template, passage, strict=True))
    cosine = dot_product / math.hypot(*template) / math.hypot(*passage)
    actual = scan_licenses(files, templates).select("license", "cosine").collect()
    assert list(map(tuple, actual)) == [("X", pytest.approx(cosine))] * 2


def test_empty_table(spark):
    assert scan_licenses(create_local_dataframe(spark, [], FILE_SCHEMA)).collect() == []
