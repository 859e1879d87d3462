import textwrap
from pathlib import Path

import pytest

from placeweave.llm.known_licenses import LICENSE_TEXTS
from placeweave.llm.licenses import (
    built_in_licenses,
    canonical_text,
    license_digests,
    read_license_folder,
    scan_licenses,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_colliding_columns,
    make_documents,
    extra_columns_preserved,
    random_text,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matches_only_full_license_texts_regardless_of_formatting(spark):
    # The copyright holders are fictional.
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    british_mit = textwrap.fill(
        mit.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        28,
    )
    bulleted_bsd = (
        bsd.replace("HOLDER OR", "OWNER OR")
        .replace("1.", " *")
        .replace("2.", "(b)")
        .replace("3.", "iii.")
    )
    header = textwrap.indent(
        "Copyright The Example Authors\n\n" + LICENSE_TEXTS["Apache-2.0"],
        "# ",
        lambda line: True,
    )
    cases = [
        ("MIT License\n\nCopyright (c) 2021 Example Ltd\n\n" + mit, ["MIT"], True),
        (
            "© 1999 Example\r\n" + british_mit.upper().replace("\n", "\r\n"),
            ["MIT"],
            True,
        ),
        (
            "Copyright 2008, Example Inc.\nAll rights reserved.\n\n" + bulleted_bsd,
            ["BSD-3-Clause"],
            True,
        ),
        (header.replace("http:", "https:") + "\n\nimport sys\n", ["Apache-2.0"], False),
        (
            random_text(1, 50_000, 10)
            + "\nLicensed under CC BY-NC 4.0.\n"
            + random_text(2, 9),
            ["CC-BY-NC-4.0"],
            False,
        ),
        (
            "Released under GPLv3\nAll rights reserved.",
            ["GPL-3.0-only", "LicenseRef-all-rights-reserved"],
            False,
        ),
        (
            f"{random_text(3, 40)}\n\n{mit}\n\n{random_text(4, 9)}\n\n\n{bsd}\n\nThe end.",
            ["BSD-3-Clause", "MIT"],
            False,
        ),
        (
            random_text(5, 30_000, 3).replace("\n", "\n\n") + "\n\n" + mit,
            ["MIT"],
            False,
        ),
        (mit.replace("\n\n", "\n\nNot on Sundays.\n\n", 1), [], False),
        (mit.replace("free of charge", "for a fee"), [], False),
        (mit + " The Software shall be used on Sundays only.", [], False),
        ("This is not released under the MIT License.", [], False),
        *((text, [], False) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        (None if i % 3 == 0 else i // 2, case[0]) for i, case in enumerate(cases)
    ] * 2
    extra_columns = make_colliding_columns("digest", "ids")
    result = scan_licenses(
        make_documents(spark, rows, licenses="replaced", **extra_columns)
    ).collect()
    assert len(result) == len(rows) and extra_columns_preserved(result, extra_columns)
    actual = {row.text: (row.licenses, row.is_license_text) for row in result}
    assert [actual[case[0]] for case in cases] == [case[1:] for case in cases]


def test_built_in_license_texts_are_unique(spark):
    catalog = built_in_licenses(spark)
    texts = (
        catalog.select("license_id", canonical_text(catalog.text).alias("text"))
        .distinct()
        .collect()
    )
    assert len({row.text for row in texts}) == len(texts)


def test_custom_catalog_and_empty_table(spark):
    catalog = spark.sql(
        "VALUES ('house', 'Use it, but favour us.'), ('blank', '...'), ('none', NULL)"
    )
    catalog = catalog.toDF("license_id", "text")
    result = scan_licenses(
        make_documents(spark, [(1, "USE IT BUT\nFAVOR US"), (2, "!")]), catalog
    )
    assert sorted(result.select("doc_id", "licenses").collect()) == [
        (1, ["house"]),
        (2, []),
    ]
    assert (
        scan_licenses(make_documents(spark, []), catalog).select("licenses").collect()
        == []
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="needs the licence texts that Debian systems carry",
)
def test_matches_long_licenses_by_digest(spark):
    files = {name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")}
    files |= {name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")}
    files |= {
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    texts = {
        license_id: (SYSTEM_LICENSES / name).read_text()
        for name, license_id in files.items()
    }
    cases = [(text, license_id) for license_id, text in texts.items()]
    cases += [
        (textwrap.indent(text.upper(), " * ").replace("\n", "\r\n"), license_id)
        for text, license_id in cases
    ]
    cases += [
        (texts["Apache-2.0"].partition(end)[0], "Apache-2.0")
        for end in ("APPENDIX: How", "END OF TERMS")
    ]
    cases += [(texts["Apache-2.0"].replace("irrevocable", "revocable"), None)]
    result = scan_licenses(
        make_documents(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    for row, (_, license_id) in zip(sorted(result.collect()), cases, strict=True):
        assert (row.is_license_text and row.licenses) == (
            [license_id] if license_id else False
        )


def test_ignores_holder_names_but_rejects_modified_terms(spark):
    # The company is fictional.
    bsd, mit = (
        " ".join(LICENSE_TEXTS[name].split()) for name in ("BSD-3-Clause", "MIT")
    )
    custom_bsd = bsd.replace("the copyright holder nor", "Example & Sons, Inc. nor")
    custom_bsd = custom_bsd.replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE & SONS"
    )
    custom_bsd = custom_bsd.replace(
        "THE COPYRIGHT HOLDER OR CONTRIBUTORS", "EXAMPLE & SONS"
    )
    texts = [
        custom_bsd,
        mit.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE"),
        custom_bsd.replace("prior written", "oral"),
    ]
    assert custom_bsd.upper().count("EXAMPLE") == 3 and texts[1] != mit
    result = scan_licenses(make_documents(spark, list(enumerate(texts))))
    assert [row.licenses for row in sorted(result.collect())] == [
        ["BSD-3-Clause"],
        ["MIT"],
        [],
    ]


def test_matches_digest_catalog_loaded_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it,\n\nbut favour us.\n")
    (tmp_path / "Garden").write_text("Water it.")
    digests = license_digests(read_license_folder(spark, str(tmp_path)))
    result = scan_licenses(
        make_documents(
            spark, [(1, "use it but favor us"), (2, "WATER IT"), (3, "Use it")]
        ),
        digests,
    )
    assert [row.licenses for row in sorted(result.collect())] == [
        ["House-1.0"],
        ["Garden"],
        [],
    ]
