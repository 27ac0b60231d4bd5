"""Tests for license classification. The notices are synthetic and use the wording of public licenses."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
)
from tests.support import assert_rows_equal
from wellfix.llm import jobs
from wellfix.llm.licenses import LicenseClassifier

pytestmark = pytest.mark.side_by_side

EXPECTED_FAMILIES = {
    "Our library is made available under the MIT license.": ["mit"],
    "# Licensed under the Apache\n# License, Version 2.0": ["apache"],
    "You may share it under the GNU Lesser General Public License, version 2.1.": [
        "lgpl"
    ],
    "It is distributed under the GNU Affero General Public License.": ["agpl"],
    "Photos are licensed under CC BY-SA 3.0.": ["cc-by-sa"],
    "Licensed under CC BY 4.0.": ["cc-by"],
    "(c) Example Ltd. All rights reserved.\r\nReleased under the BSD License.": [
        "all-rights-reserved",
        "bsd",
    ],
    "Licensed under the Quokka Community License, Version 2.0.": ["unknown"],
    "Apache helicopters flew over MIT on the day he lost his license.": [],
    "The general public has rights, and all tables were reserved.": [],
}
GIVEN_NOTICES = {
    "All rights reserved.": "all-rights-reserved",
    "Apache License": "apache",
    "CC BY-NC": "cc-by-nc",
    "GNU General Public License": "gpl",
    "MIT License": "mit",
}


@pytest.fixture(scope="module")
def classifier():
    return LicenseClassifier.train()


def test_classifies_unseen_wording_unknown_licenses_and_non_license_text(
    spark, classifier
):
    expected = EXPECTED_FAMILIES | dict.fromkeys(EDGE_CASE_TEXTS, [])
    rows = classifier.with_licenses(
        documents(spark, [(None, text) for text in expected] * 2)
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert {row.text: row.licenses for row in rows} == expected and len(
        rows
    ) == 2 * len(expected)
    assert classifier.held_out_accuracy > 0.97


def test_locates_notice_in_long_text(spark, classifier):
    text = f"{random_text(1, 50_000)}\n\nReleased under the MIT License.\n{random_text(2, 50)}"
    (notice,) = classifier.with_licenses(documents(spark, [(1, text)])).first().notices
    assert text[notice.start : notice.end] == "Released under the MIT License"
    assert notice.probability > 0.9 and notice.similarity == 1


def test_custom_training_examples_add_license_family(spark):
    rows = [
        (f"{random_text(seed, 1)} Shared under the Quokka Community Pact.", "quokka")
        for seed in range(60)
    ]
    custom_classifier = LicenseClassifier.train(
        spark.createDataFrame([*rows, (None, "mit")], "text string, family string")
    )
    result_df = custom_classifier.with_licenses(
        documents(spark, [(1, "Shared under the Quokka Community Pact")])
    )
    assert result_df.first().licenses == ["quokka"]


def test_empty_input_and_null_text(spark, classifier):
    assert classifier.with_licenses(documents(spark, [])).collect() == []
    assert classifier.with_licenses(documents(spark, [(1, None)])).first().notices == []


def test_job_detects_notices_in_sample_data(spark, tables):
    docs = pq.read_table(f"{tables('sf0.01')}/documents.parquet").to_pydict()
    expected = [
        ",".join(family for phrase, family in GIVEN_NOTICES.items() if phrase in text)
        for text in docs["text"]
    ]
    result_df = jobs.license_notices(spark, tables("sf0.01")).select(
        "doc_id", "licenses"
    )
    assert_rows_equal(result_df, zip(docs["doc_id"], expected))
