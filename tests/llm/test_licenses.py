"""Tests for license detection. The notices here are synthetic and worded unlike any template."""

import pytest
from pyspark.sql.functions import col, isnull, size

from lineloom.llm.license_templates import templates
from lineloom.llm.licenses import scan_licenses, train_license_model
from tests.llm.texts import (
    documents,
    generate_text,
    make_dirty_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_dicts, get_physical_plan

HELD_OUT_EXAMPLES = {
    "Our library is provided under the MIT license, see the file for details.": "MIT",
    "Copyright 2031 Acme. All rights reserved. Distributed under the MIT License.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
    "software and associated\ndocumentation files": "MIT",
    "Made available under the terms of the Apache License 2.0": "Apache",
    "// covered by a BSD-style license that can be found in the root folder": "BSD",
    "You may use it under the GNU General Public License, either version 2 or later.": "GPL",
    "THE PLUGIN IS LICENSED UNDER THE GNU LESSER GENERAL PUBLIC LICENSE V3": "LGPL",
    "The server is published under the GNU Affero General Public License v3.": "AGPL",
    "These files are distributed under the Mozilla Public License 2.0.": "MPL",
    "Photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "Content is available under CC-BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "The data set is released under CC BY-NC-SA 4.0 for research.": "CC-BY-NC",
    "It is shared under a Creative Commons Attribution-NoDerivatives license.": "CC-BY-ND",
    "This dataset is released under CC0.": "public-domain",
    "© 2031 Acme Corp. All Rights Reserved": "proprietary",
    "The MIT campus lies on the river.": "unknown",
    "Apache helicopters were released for public view.": "unknown",
    "My fishing license expired last year.": "unknown",
    "The tool is licensed under the Acme Shared Source License.": "unknown",
    "The general was not available for work.": "unknown",
}


@pytest.fixture(scope="module")
def corpus(spark, larger_sample):
    return spark.read.parquet(f"{larger_sample}/documents.parquet")


@pytest.fixture(scope="module")
def model(corpus):
    return train_license_model(corpus)


def test_classifies_held_out_notices_and_ignores_unrelated_mentions(spark, model):
    assert not set(HELD_OUT_EXAMPLES) & {text for _, text in templates()}
    rows = [
        (n, f"{generate_text(60, n)}\n{text}\n\n{generate_text(9, n)}")
        for n, text in enumerate(HELD_OUT_EXAMPLES)
    ]
    predicted = dict(
        collect_multiset(
            scan_licenses(documents(spark, rows), model), "doc_id", "license"
        ).keys()
    )
    errors = {
        text: predicted[n]
        for n, text in enumerate(HELD_OUT_EXAMPLES)
        if predicted[n] != HELD_OUT_EXAMPLES[text]
    }
    assert set(errors.values()) <= {"unknown"} and len(errors) <= 2, errors


def test_prediction_requires_template_confirmation(spark, model):
    text = f"{generate_text(50_000, 1)}\nAll rights reserved.\nSold under the GNU General Public License."
    (row,) = collect_dicts(
        scan_licenses(documents(spark, [(1, text)]), model, min_similarity=1.0)
    )
    findings = [
        (finding["paragraph"], finding["family"], finding["confirmed"])
        for finding in row["findings"]
    ]
    assert findings == [(2000, "proprietary", True), (2001, "GPL", False)]
    assert (row["license"], row["families"]) == ("proprietary", ["proprietary"])
    assert 0.5 < row["probability"] <= 1


@pytest.mark.parametrize("before", ['"Er kam mit dem Rad." ', "mit | " * 30])
def test_notice_on_separate_line_is_unaffected_by_preceding_line(spark, model, before):
    scanned_df = scan_licenses(
        documents(spark, [(1, f"{before}\nAll rights reserved.")]), model
    )
    assert collect_multiset(scanned_df, "license") == {("proprietary",): 1}


def test_detects_all_sample_notices_without_false_positives(corpus, model):
    scanned_df = scan_licenses(corpus, model)
    has_notice = col("text").rlike("(?i)licensed under|MIT License|rights reserved")
    outcomes = collect_multiset(
        scanned_df.join(corpus, "doc_id").select(
            has_notice, col("license") != "unknown"
        )
    )
    assert set(outcomes) == {(True, True), (False, False)}
    assert "Python" not in get_physical_plan(
        scanned_df
    ) and "UDF" not in get_physical_plan(scanned_df)


def test_returns_one_result_per_dirty_row(spark, model):
    rows = [
        *make_dirty_rows(),
        *[(doc_id, "Released under the MIT License.") for doc_id in (100, None)],
    ]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)), model)
    assert collect_multiset(
        scanned_df.select("license", isnull("probability"), size("findings"))
    ) == {
        ("unknown", True, 0): len(rows) - 2,
        ("MIT", False, 1): 2,
    }
