"""Test the pruned licence scan against a brute-force comparison of passages and templates."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from ratingspark.llm import licences
from ratingspark.llm.licence_templates import PASSAGES, standard_templates
from tests.llm.conftest import prose
from tests.support.compare import assert_rows


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_pruning_preserves_all_matches(make_documents, min_dice):
    # Deliberately corrupt the licence texts by dropping and appending random words.
    rng = random.Random(7)
    templates = standard_templates()
    texts = []
    for template in rng.choices(templates, k=150) + list(PASSAGES) * 6:
        words = [word for word in template.text.split() if rng.random() < 0.9]
        texts.append(
            " ".join(words + prose(len(texts), 6).split()[: rng.randrange(4)]).lower()
        )
    references = [(bigrams(template.text), template.licence) for template in templates]
    expected = []
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        neg_dice, licence = min(
            (-2 * len(doc_bigrams & x) / (len(doc_bigrams) + len(x)), name)
            for x, name in references
        )
        expected += [(doc_id, licence, -neg_dice)] * (-neg_dice >= min_dice)
    result = licences.find_notices(make_documents(texts), min_dice=min_dice)
    assert 50 < len(expected) < len(texts)
    assert_rows(result.select("doc_id", "licence", "dice"), expected)


def test_detects_notices_in_lines_sentences_and_comment_blocks(make_documents):
    mit = next(passage.text for passage in PASSAGES if passage.licence == "MIT")
    texts = [
        f"{prose(1, 30_000)}\nLicensed under the GNU General Public License, version 3.",
        f"{prose(2, 40)} Licenced under CC BY-NC 4.0. Then {prose(3, 40)}",
        textwrap.indent(
            f"Intro\n\n{textwrap.fill(mit, 60)}\n\n{prose(4, 90)}", "# ", bool
        ),
        "Released under the MIT License.\nCopyright. ALL RIGHTS RESERVED",
        "She lost her driving license under the bridge, where all tables were reserved.",
    ]
    result = licences.scan_licences(make_documents(texts)).orderBy("doc_id").collect()
    assert [(row.licences, row.family, row.dice) for row in result] == [
        (["GPL-3.0"], "copyleft", 1.0),
        (["CC-BY-NC-4.0"], "restricted", 1.0),
        (["MIT"], "permissive", 1.0),
        (["All-Rights-Reserved", "MIT"], "proprietary", 1.0),
        ([], None, None),
    ]


def test_edge_case_rows(make_documents, odd_rows):
    rows = [*odd_rows[:-1], *[(60, "MIT License")] * 2, (None, "ISC License")]
    ids, texts = zip(*rows)
    result = licences.scan_licences(make_documents(texts, ids)).select(
        "doc_id", "licence"
    )
    assert_rows(
        result, [(doc_id, {60: "MIT", None: "ISC"}.get(doc_id)) for doc_id in ids]
    )


def test_empty_table_and_no_templates(make_documents):
    assert licences.scan_licences(make_documents([])).count() == 0
    assert (
        licences.find_notices(make_documents(["MIT License"]), templates=[]).count()
        == 0
    )
