import textwrap

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from newstide.llm.license_templates import TEMPLATES, LicenseTemplate
from newstide.llm.licenses import LicenseScanner, find_licenses
from tests.frames import evaluate_expression
from tests.llm.corpora import BLANK_TEXTS, ProseGenerator

SCANNER = LicenseScanner()


def detect_licenses(text):
    return [finding["license"] for finding in SCANNER.scan(text)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_identifies_each_template_unambiguously_in_wrapped_comment(template):
    prose = ProseGenerator(8)
    notice = textwrap.indent(textwrap.fill(template.wording.upper(), 30), " * ")
    text = f"{prose.sentences(30)}\n{notice}\n{prose.sentences(30)}"
    assert SCANNER.worth_scanning(pa.array([prose.sentences(9), text])).tolist() == [1]
    [finding] = SCANNER.scan(text)
    assert (finding["license"], finding["similarity"], finding["differences"]) == (
        template.license,
        1,
        [],
    )
    assert text[finding["start"] : finding["end"]] == notice.strip(" *.")


def test_detects_modified_license_and_reports_differences():
    # Synthetic license text, deliberately modified for this test.
    modified_text = (
        TEMPLATES[1]
        .wording.replace("any person", "no company")
        .replace("sublicense, ", "")
    )
    [finding] = SCANNER.scan(modified_text)
    assert (finding["license"], finding["differences"]) == (
        "MIT",
        ["any person -> no company", "sublicense -> "],
    )
    assert 0.95 < finding["similarity"] < 1 and finding["bytes_saved"] > 200


def test_ignores_mentions_and_unknown_versions():
    assert (
        detect_licenses(
            "She studied at MIT and lost her license. All his rights were reserved."
        )
        == []
    )
    assert detect_licenses("Licensed under the Apache License, Version 1.1.") == []
    assert (
        detect_licenses(
            "We compared the Apache License with many others of the web 2.0 era."
        )
        == []
    )


def test_find_licenses_handles_blank_duplicate_and_long_texts(spark):
    notices = "All rights reserved. All rights reserved.\nLicensed under CC BY-NC 4.0."
    expected = [*["LicenseRef-All-Rights-Reserved"] * 2, "CC-BY-NC-4.0"]
    texts = [
        *BLANK_TEXTS,
        notices,
        notices,
        f"{ProseGenerator(9).sentences(20_000)} Distributed under the MIT license",
    ]
    licenses_col = find_licenses(col("value"))["license"]
    assert evaluate_expression(spark, licenses_col, texts) == [
        [],
        [],
        [],
        expected,
        expected,
        ["MIT"],
    ]
    assert evaluate_expression(spark, licenses_col, []) == []


def test_rejects_custom_template_missing_its_required_phrase():
    with pytest.raises(ValueError, match="essential phrases"):
        LicenseScanner(
            [LicenseTemplate("House", "For use within the house only.", ("garden",))]
        )
