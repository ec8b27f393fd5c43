"""Test that licence detection ignores formatting but rejects modified wording."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm import corpus
from tests.llm.corpus import index_by_key, create_documents_df, generate_text
from tidewatt.llm import licences
from tidewatt.llm.licence_texts import NOTICE_PREFIXES, known_names, known_texts
from tidewatt.llm.licences import (
    EQUIVALENT_SPELLINGS,
    canonical_text,
    read_catalogue,
    scan_licences,
)
from tidewatt.llm.queries import licence_report

LICENCE_TEXTS = dict(reversed(list(known_texts())))
MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]
RESERVED = "LicenseRef-All-Rights-Reserved"
# Licence directory on Debian-based systems, and the SPDX identifier of each file in it.
SYSTEM_TEXTS = Path("/usr/share/common-licenses")
SYSTEM_LICENCES = {
    name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")
}
SYSTEM_LICENCES |= {
    name: f"{name}.0-only" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
}
SYSTEM_LICENCES |= {
    name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")
}
SYSTEM_LICENCES |= {"Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"}

# Each case is (text, full-text licence match, all declared licences). Copyright holders are fictitious.
CASES = [
    (MIT, "MIT", ["MIT"]),
    (
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Ann Example\r\n\r\n{MIT.upper()}",
        "MIT",
        ["MIT"],
    ),
    (
        textwrap.indent(
            textwrap.fill(MIT.replace("sublicense", "sub-licence"), 16), " * "
        ),
        "MIT",
        ["MIT"],
    ),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (f"{MIT} Not for use on Sundays.", None, []),
    (
        f"© 2030 Example Ltd\nAll rights reserved.\n\n{BSD.replace('2. ', '* ')}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (
        BSD.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR"),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (
        f"{generate_text(1, 90)}\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.",
        None,
        ["CC-BY-NC-4.0", "MIT"],
    ),
    (
        f"{generate_text(2, 90)}\n\n{textwrap.fill(LICENCE_TEXTS['MPL-2.0'], 40)}\n \n{generate_text(3, 9)}",
        None,
        ["MPL-2.0"],
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0-only",
        ["GPL-3.0-only"],
    ),
    ("It was never released under the MIT License.", None, []),
    (
        f"Copyright (c) 2020 Ann. Commercial use and model training are forbidden.\n{MIT}",
        None,
        [],
    ),
    (f"Copyright (c) 2020 Ann. Ask first.\n\n{MIT}", None, []),
    (f"COPYRIGHT 2020 ANN INC., FOR RESEARCH ONLY\n\n{MIT}", None, []),
    (f"Copyright (c) 2020 Ann {' '.join(MIT.split())}", "MIT", ["MIT"]),
    (
        f"Copyright 2019-2020, A. B. Example, Inc. <a@example.test>. All rights reserved.\n{MIT}",
        "MIT",
        ["MIT"],
    ),
    ("Copyright 2020 Ann. All rights reserved.", None, [RESERVED]),
    (f"{generate_text(4, 30)}\nAll rights reserved.", None, [RESERVED]),
    (
        textwrap.indent(f"Copyright 2020 Ann\n{BSD}", " " * 41),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
]


def test_matches_reformatted_but_not_reworded_licences(spark, native):
    rows = [(i, case[0], "a") for i, case in enumerate(CASES)] + corpus.edge_case_rows()
    actual = index_by_key(native(scan_licences(create_documents_df(spark, rows))))
    expected = dict.fromkeys(corpus.get_texts_by_id(rows), (None, [], False))
    expected |= {
        i: (full_match, declared, bool(declared))
        for i, (_, full_match, declared) in enumerate(CASES)
    }
    assert {doc_id: row[2:] for doc_id, row in actual.items()} == expected
    assert actual[-5].digest == actual[-3].digest == hashlib.sha256(b"").hexdigest()
    assert actual[-2].digest == actual[-1].digest == hashlib.sha256(b"one").hexdigest()


def test_scans_with_file_catalogue_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(licences, "BROADCAST_DIGESTS", 0)
    for name, text in {
        "Made-Up-1.0": generate_text(1, 500),
        "Made-Up-Twin": generate_text(1, 500),
        "Blank": "\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text, encoding="utf-8")
    documents_df = create_documents_df(
        spark,
        [
            (1, generate_text(1, 500).replace("\n", " "), "a"),
            (2, MIT, "a"),
            (3, "", "a"),
        ],
    )
    actual = index_by_key(
        scan_licences(documents_df, read_catalogue(spark, str(tmp_path)))
    )
    assert actual[1][2:4] == ("Made-Up-1.0", ["Made-Up-1.0", "Made-Up-Twin"])
    assert not actual[2].has_license and not actual[3].has_license


@pytest.mark.skipif(
    not SYSTEM_TEXTS.exists(), reason="needs the system's licence texts"
)
def test_detects_long_licences_by_full_text(spark):
    texts, expected = [], []
    for name, licence in SYSTEM_LICENCES.items():
        text = (SYSTEM_TEXTS / name).read_text()
        commented = textwrap.indent(
            text.upper().replace("LICENSE", "LICENCE"), "// "
        ).replace("\n", "\r\n")
        texts += [
            text,
            f"Copyright 2031 Ann Example\n\n{commented}",
            text.replace(" not ", " ", 1) + "Except Ann.",
        ]
        expected += [licence, licence, None]
    actual = index_by_key(
        scan_licences(
            create_documents_df(spark, [(i, text, "a") for i, text in enumerate(texts)])
        )
    )
    assert [actual[i].license_id for i in range(len(texts))] == expected


def test_job_matches_line_by_line_reference_on_sample_data(spark, data_dir):
    def normalise(text: str) -> str:
        cleaned = " ".join(re.findall(r"[^\W_]+", text.lower()))
        return re.sub(
            "|".join(EQUIVALENT_SPELLINGS),
            lambda match: EQUIVALENT_SPELLINGS[match[0]],
            cleaned,
        )

    notices = [
        (licence, f"{prefix} {name}")
        for licence, name in known_names()
        for prefix in NOTICE_PREFIXES
    ]
    licence_by_text = {
        normalise(text): licence for licence, text in [*known_texts(), *notices]
    }
    expected = {}
    for doc_id, text, _ in corpus.read_document_rows(data_dir / "sf0.01"):
        declared = sorted(
            {
                licence_by_text[line]
                for line in map(normalise, text.split("\n"))
                if line in licence_by_text
            }
        )
        expected[doc_id] = declared or [RESERVED] * bool(
            re.search("(?im)^copyright .*all rights reserved", text)
        )
    actual = index_by_key(licence_report(spark, str(data_dir / "sf0.01")))
    assert {doc_id: row.licenses for doc_id, row in actual.items()} == expected and any(
        expected.values()
    )


def test_canonical_text_normalises_formatting_and_spelling(spark):
    text = "# Copyright 2031 X\n# (a) The “Licence”,\n# copyright notice & HTTPS://x.test — whilst"
    [[actual]] = spark.range(1).select(canonical_text(lit(text))).collect()
    assert actual == "the license copyright notice and http x test while"


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_documents_df(spark, [])).isEmpty()
