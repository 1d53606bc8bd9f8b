"""Tests for license scanning, with notices at varying offsets relative to the scan windows."""

import pytest

from playmart.llm.__main__ import main
from playmart.llm.license_templates import TEMPLATES, Template
from playmart.llm.licenses import scan_licenses
from tests.llm.support import column, make_documents_df, replace_words, prose, run_sql
from tests.support.compare import to_tuples

# The copyright holder is made up for the test.
BSD_NOTICE = """Copyright (c) 2020, Example Works. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

{} Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
{} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def test_detects_every_template_at_any_offset(spark):
    cases = [
        (template, offset)
        for template in TEMPLATES
        for offset in (0, 1, 7, 23, 58, 301)
    ]
    texts = [
        f"{prose(n, n)} {template.text} {prose(-n, n % 2 * 90)}"
        for template, n in cases
    ]
    result_df = scan_licenses(make_documents_df(spark, texts))
    assert column(result_df, "licenses") == [
        [template.license] for template, _ in cases
    ]
    assert column(result_df, "license_category") == [
        template.category for template, _ in cases
    ]


def test_modified_notices_match_iff_containment_meets_threshold(spark):
    def get_trigrams(text):
        return set(zip(*(text.split()[i:] for i in range(3))))

    templates = [
        Template(str(size), "copyleft", prose(size, size)) for size in (12, 20, 33, 200)
    ]
    texts, expected = [], []
    for n, template in enumerate(templates * 60):
        modified = replace_words(
            template.text, n, n // 4 % (int(template.license) // 8 + 2)
        )
        containment = len(get_trigrams(modified) & get_trigrams(template.text)) / len(
            get_trigrams(template.text)
        )
        texts.append(f"{prose(-n, n)} {modified} {prose('end', 500)}")
        expected.append([pytest.approx(containment)] * (containment >= 0.8))
    result_df = scan_licenses(make_documents_df(spark, texts), templates)
    assert 60 < sum(map(len, expected)) < 200
    assert (
        column(result_df.select("doc_id", "notices.containment"), "containment")
        == expected
    )


def test_reports_notice_spans_and_most_restrictive_category(spark):
    notices = ["under the MIT\n# license", "cc by-nc 4.0", "Under the MIT License"]
    text = f"É😀 {notices[0]}; {prose(1, 200_000)} “{notices[1]}” {notices[2]}"
    (row,) = scan_licenses(make_documents_df(spark, [text])).collect()
    assert [text[notice.start : notice.end] for notice in row.notices] == notices
    assert (row.licenses, row.license_category) == (
        ["CC-BY-NC-4.0", "MIT"],
        "noncommercial",
    )


def test_distinguishes_full_bsd_notices_without_titles(spark):
    third_clause = (
        "Neither the name of Example Works nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."
    )
    bsd2 = [BSD_NOTICE.format("1.", "2.", ""), BSD_NOTICE.format("*", "*", "")]
    bsd3 = [
        BSD_NOTICE.format("1.", "2.", f"3. {third_clause}"),
        BSD_NOTICE.format("*", "*", third_clause),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, [*bsd2, *bsd3, bsd2[0] + bsd3[0], bsd3[1] + bsd2[1]])
    )
    bsd_ids = ["BSD-2-Clause", "BSD-3-Clause"]
    assert (
        column(result_df, "licenses")
        == [bsd_ids[:1]] * 2 + [bsd_ids[1:]] * 2 + [bsd_ids] * 2
    )
    assert column(result_df, "license_category") == ["permissive"] * 6


def test_repeated_phrase_does_not_extend_span_over_next_notice(spark):
    terms = BSD_NOTICE.format("1.", "2.", "").partition("THIS SOFTWARE")[0]
    text = (
        f"{terms} The images are CC BY-NC 4.0, in spite of the above copyright notice."
    )
    result_df = scan_licenses(make_documents_df(spark, [text]))
    assert column(result_df, "licenses") == [["BSD-2-Clause", "CC-BY-NC-4.0"]]


def test_identifies_older_creative_commons_versions(spark):
    notice_by_license = {
        "CC-BY-2.0": "CC BY 2.0",
        "CC-BY-NC-SA-2.5": "https://creativecommons.org/licenses/by-nc-sa/2.5/",
        "CC-BY-ND-3.0": "Creative Commons Attribution-NoDerivs 3.0 Unported",
        "CC-BY-NC-ND-1.0": "Creative Commons Attribution-NoDerivs-NonCommercial 1.0 Generic",
    }
    result_df = scan_licenses(
        make_documents_df(spark, list(notice_by_license.values()))
    )
    assert column(result_df, "licenses") == [[name] for name in notice_by_license]


def test_ignores_incidental_mentions_and_scattered_phrases(spark):
    scattered = f"under the MIT {prose(1, 50)} the MIT License"
    docs = make_documents_df(
        spark, [None, "", "She left MIT and lost her license to drive.", scattered]
    )
    assert column(scan_licenses(docs), "license_category") == [None] * 4
    assert column(scan_licenses(docs, templates=[]), "notices") == [[]] * 4


@pytest.mark.parametrize(
    "template", [("X", "copyleft", "too short"), ("X", "free", "a b c")]
)
def test_rejects_invalid_templates(spark, template):
    with pytest.raises(ValueError, match="template needs|unknown categories"):
        scan_licenses(make_documents_df(spark, []), [Template(*template)])


def test_cli_detects_corpus_licenses_without_false_positives(
    spark, medium_dir, tmp_path
):
    notice_by_license = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    texts = to_tuples(run_sql("SELECT text FROM documents ORDER BY doc_id", medium_dir))
    expected = [
        [name for name, notice in notice_by_license.items() if notice in text]
        for (text,) in texts
    ]
    assert any(expected)
    main(["document_licenses", medium_dir, str(tmp_path / "found")])
    assert column(spark.read.parquet(str(tmp_path / "found")), "licenses") == expected
