"""Near licence families are told apart, on notices that training doesn't see (made up for the test)."""

from __future__ import annotations

import pytest

from lectern.llm import license_scan

NOTICES = [
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL", "This server is licensed under the GNU Affero General Public License version 3 or later."),
    ("GPL", "You may redistribute it under the terms of the GNU General Public License, version 2."),
    ("CC-BY-ND", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-ND", "This photo is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License."),
    ("CC-BY-NC-SA", "Licensed under CC BY-NC-SA 4.0."),
]


@pytest.fixture(scope="module")
def found(spark, small_root):
    corpus = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text")
    notices = [(-i - 1, f"First line.\n{text}") for i, (_, text) in enumerate(NOTICES)] + [(-99, None), (-98, ""), (-97, "He lost his driving license. " * 3000)]
    both = corpus.unionByName(spark.createDataFrame(notices, "doc_id long, text string"))
    return {r["doc_id"]: r["family"] for r in license_scan.scan_licenses(both).where("doc_id < 0").collect()}


def test_notices_get_their_own_family(found):
    assert found == {-i - 1: family for i, (family, _) in enumerate(NOTICES)}


def test_no_licences_in_an_empty_table(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
