import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from shelfmill.llm import queries
from shelfmill.llm.license_notices import PHRASES, Template
from shelfmill.llm.licenses import block_stride, scan_licenses
from tests.llm.corpus import documents, build_edge_case_rows, generate_text
from tests.support import read_table_rows


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_base_findings(text: str | None) -> tuple:
    words = tokenize(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (i, label)
        for phrase, label in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)

    def generate_letters(count: int) -> str:
        return " ".join(rng.choices("abcdef", [6, 4, 3, 2, 1, 1], k=count))

    templates = [
        Template(f"l{template_id}", "", generate_letters(rng.randint(2, 11)))
        for template_id in range(25)
    ]
    rows = [(doc_id, generate_letters(rng.randint(0, 90))) for doc_id in range(80)]
    stride, expected = block_stride(templates), {}
    for doc_id, text in rows:
        bigrams = list(pairwise(text.split()))
        for start in range(0, len(bigrams), stride):
            for template_id, template in enumerate(templates):
                template_bigrams = set(pairwise(template.text.split()))
                if (
                    containment := len(
                        template_bigrams & set(bigrams[start : start + 2 * stride])
                    )
                    / len(template_bigrams)
                ) >= threshold:
                    expected[doc_id, start, template_id] = containment
    actual = scan_licenses(documents(spark, rows), templates, {}, threshold).collect()
    assert {
        (row.doc_id, *match[:2]): match.containment
        for row in actual
        for match in row.matches
    } == expected


def test_labels_notices_in_edge_case_and_long_texts(spark):
    # Synthetic notices, some of them deliberately misquoted.
    notices = {
        "Released UNDER the\nMIT-License. cc_by_nc, CC BY-NC": "cc-by-nc,mit",
        "Apache License, Version 2.0; all rights reserved": "all-rights-reserved,apache-2",
        "under the GNU General Public License, version 3.": "gpl,gpl-3",
        "Redistribution and use in source and object forms, with or without modification, are permitted provided "
        "that the following conditions are met": "bsd",
        "all of the rights that were reserved under the émit licensé": "",
        generate_text(random.Random(0), 150_000) + " under the mit license": "mit",
    }
    rows = [*enumerate(notices), *build_edge_case_rows()]
    actual = scan_licenses(documents(spark, rows)).collect()
    expected = (
        (doc_id, *compute_base_findings(text), notices.get(text, ""))
        for doc_id, text in rows
    )
    assert Counter(row[:7] for row in actual) == Counter(expected)
    assert all(
        0.8 <= row.score <= 1 if row.labels else row.score == 0 for row in actual
    )


def test_stronger_match_elsewhere_does_not_suppress_same_family_label(spark, tmp_path):
    # Synthetic notices, the second deliberately misquoted. The offsets move them across block boundaries.
    distant_notices = (
        "CC BY-SA " + "word " * 400 + "Creative Commons Attribution 4.0 License"
    )
    labels_by_text = {
        distant_notices: "cc-by,cc-by-sa",
        "GNU General Public License, version 3": "gpl,gpl-3",
    }
    cases = [
        ("word " * offset + text, labels)
        for text, labels in labels_by_text.items()
        for offset in range(130)
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.license_findings(spark, str(tmp_path)).collect())
    assert [row.labels for row in actual] == [labels for _, labels in cases]
    assert {(match.label, match.containment) for match in actual[0].matches} == {
        ("cc-by-sa", 1),
        ("cc-by", 0.8),
    }


def test_labels_only_sample_documents_with_notices(spark, folders):
    findings_by_id = {
        row.doc_id: row
        for row in queries.license_findings(spark, folders["medium"]).collect()
    }
    for row in read_table_rows(folders["medium"], "documents"):
        assert findings_by_id[row["doc_id"]][1:6] == compute_base_findings(row["text"])
        assert ("gpl-3" in findings_by_id[row["doc_id"]].labels) == (
            "General Public License, version 3" in row["text"]
        )
        assert (
            re.search("(?i)licen|rights", row["text"])
            or not findings_by_id[row["doc_id"]].labels
        )
