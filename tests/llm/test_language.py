"""Language identification. The pages and addresses here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpus import collect_sorted_by_id, read_sample_rows, table
from tillmine.llm.language import identify_languages
from tillmine.llm.language_model import train_language_model
from tillmine.llm.queries import languages
from tillmine.llm.web import (
    extract_host_parts,
    extract_declared_language,
    extract_visible_text,
)
from tillmine.sources.tables import read_table

PAGE_SCHEMA = "page_id bigint, url string, html string"
ENGLISH = (
    "the weather was good and they went with their friends through the woods taxi "
)
GERMAN = "das wetter war schön und sie gingen mit ihren freunden durch den wald taxi "


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, ENGLISH, "en-GB", "a"), (2, GERMAN, "DE", "a"), (3, None, "fr", "a")]
    return train_language_model(table(spark, [*rows, (4, "unlabelled", None, "a")]))


def test_extracts_host_parts_declared_language_and_visible_text(spark):
    rows = [
        (0, "HTTPS://me@WWW.Example.co.uk:80/a.b?c", "<HTML class=x LANG='en-GB'>"),
        (
            1,
            "example.de.",
            '<meta content="de" http-equiv="Content-Language"><p lang="fr">',
        ),
        (2, "feed", '<html data-lang="fr">'),
        (3, None, None),
    ]
    extracted_df = table(spark, rows, PAGE_SCHEMA).select(
        "page_id", extract_host_parts("url"), extract_declared_language("html")
    )
    assert [row[1:] for row in collect_sorted_by_id(extracted_df)] == [
        (("uk", "example.co.uk", "www.example.co.uk"), "en-GB"),
        (("de", "example.de", "example.de"), "de"),
        ((None, "feed", "feed"), None),
        ((None, None, None), None),
    ]
    markup = "<script>a='</p>'</script><nav>menu</nav><p>caf&eacute; 1 < 2<!-- open"
    assert extract_visible_text(markup).split() == ["café", "1", "<", "2"]


def test_each_metadata_signal_resolves_ambiguous_text(any_scale_spark, model):
    context_pages = [("a.mixed.example", ENGLISH), ("b.mixed.example", GERMAN)]
    context_pages += [("a.one.example", ENGLISH), ("a.other.example", GERMAN)]
    cases = [
        ("a.mixed.example", "taxi", "en"),
        ("b.mixed.example", "taxi", "de"),
        ("new.one.example", "taxi", "en"),
        ("new.other.example", "taxi", "de"),
        ("example.co.uk", "taxi", "en"),
        ("example.de", "taxi", "de"),
        (None, "<html lang=en>taxi", "en"),
        (None, "<html lang=de-AT>taxi", "de"),
        ("a.one.example", f"<html lang=en>{GERMAN}", "de"),
    ]
    rows = [(n, *page[:2]) for n, page in enumerate(cases + context_pages * 30)]
    actual = collect_sorted_by_id(
        identify_languages(table(any_scale_spark, rows, PAGE_SCHEMA), model)
    )
    assert [row.lang for row in actual[: len(cases)]] == [page[2] for page in cases]
    assert all(0.7 < row.confidence < 0.99 for row in actual[: len(cases) - 1])


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, None, None),
        *[(1, "http://example.de", "")] * 2,
        (2, "://", "<html lang=xx>123"),
        (3, None, "<p>" * 100_000 + "<" * 100_000 + GERMAN + "<script " * 50_000),
    ]
    pages = table(spark, rows, PAGE_SCHEMA)
    expected = [
        (None, "und", "und"),
        *[(1, "de", "und")] * 2,
        (2, "und", "und"),
        (3, "de", "de"),
    ]
    assert model.languages == ("de", "en")
    assert_same_rows(
        identify_languages(pages, model).select("id", "lang", "text_lang"), expected
    )
    tie = identify_languages(
        table(spark, [(1, "example.org", None)], PAGE_SCHEMA), model
    ).first()
    assert (tie.lang, tie.confidence) == ("de", pytest.approx(0.45))
    untrained_result = identify_languages(pages, train_language_model(table(spark, [])))
    assert {(row.lang, row.confidence) for row in untrained_result.collect()} == {
        ("und", 0)
    }
    assert identify_languages(pages.limit(0), model).isEmpty()


def test_unseen_languages_get_their_own_code_or_undetermined(spark, sample_dir):
    texts = {
        "ru": "погода была хорошей и они пошли с друзьями через лес",
        "ja": "天気が良かったので友達と森を歩きました",
        "it": "il tempo era bello e sono andati con i loro amici attraverso il bosco",
    }
    cases = [
        (f"example.{code}", f"<html lang={code}>{t}", code) for code, t in texts.items()
    ]
    cases += [("example.jp", texts["ja"], "ja"), ("example.org", texts["ru"], "und")]
    cases += [
        ("example.com", f"<html lang=en>{ENGLISH}", "en"),
        ("example.de", GERMAN, "de"),
    ]
    english = next(
        row for row in read_sample_rows(sample_dir, "documents") if row["lang"] == "en"
    )
    cases += [("other.ru", f"<html lang=ru>{english['text']}", "en")]
    trained_model = train_language_model(read_table(spark, sample_dir, "documents"))
    pages = table(spark, [(n, *page[:2]) for n, page in enumerate(cases)], PAGE_SCHEMA)
    actual = collect_sorted_by_id(identify_languages(pages, trained_model))
    assert [row.lang for row in actual] == [page[2] for page in cases]


def test_posteriors_match_reference_bayesian_fusion(spark, model):
    rng, pages = random.Random(0), []
    for _ in range(60):
        site = (
            rng.choice(["de", "uk", "ru", "org"]),
            rng.choice("pq"),
            rng.choice("ab"),
        )
        text = " ".join(
            rng.choices(f"{ENGLISH} {GERMAN} лес".split(), k=rng.randrange(3))
        )
        pages.append((site, rng.choice(["de", "en", "ru", None]), text))
    log_likelihoods = [model.log_likelihoods(text, 0.2) for *_, text in pages]
    likelihoods = np.array(
        [np.ones(3) if ll is None else np.exp(ll - ll.max()) for ll in log_likelihoods]
    )
    votes = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * [[bool(p[2])] for p in pages]
    )
    declared = np.array(
        [[tag == code for code in ("de", "en", "ru")] for _, tag, _ in pages]
    )
    tag_accuracy = min(
        0.95,
        (votes[declared].sum() + 5 * 0.95) / (votes[declared.any(axis=1)].sum() + 5),
    )
    corpus_prior = 0.9 * (votes.sum(axis=0) + [1, 1, 0]) / (votes.sum() + 2) + [
        0,
        0,
        0.1,
    ]
    expected = []
    for i, (site, _, _) in enumerate(pages):
        tld_mask = np.array([site[0] == suffix for suffix in ("de", "uk", "ru")])
        prior = 0.2 * corpus_prior + 0.8 * tld_mask if tld_mask.any() else corpus_prior
        levels = [
            [other[0][:depth] == site[:depth] for other in pages] for depth in (1, 2, 3)
        ]
        vote_sums = [*(votes[level].sum(axis=0) for level in levels), votes[i]]
        for level, child in zip(vote_sums, vote_sums[1:]):
            prior = (level - child + 5 * prior) / ((level - child).sum() + 5)
        joint = (
            prior
            * np.where(declared[i], tag_accuracy, (1 - tag_accuracy) / 2)
            * likelihoods[i]
        )
        expected.append((joint.argmax(), joint.max() / joint.sum()))

    rows = [
        (n, ".".join(site[::-1]), f"<html lang='{tag or ''}'>{text}")
        for n, (site, tag, text) in enumerate(pages)
    ]
    predictions = collect_sorted_by_id(
        identify_languages(table(spark, rows, PAGE_SCHEMA), model)
    )
    actual = [
        ({"de": 0, "en": 1}.get(row.lang, 2), row.confidence) for row in predictions
    ]
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    is_held_out = F.xxhash64("text") % 4 == 0
    trained_model = train_language_model(docs.where(~is_held_out))
    columns = {
        "id_column": "lang",
        "address_column": "source",
        "content_column": "text",
    }
    result = identify_languages(
        docs.where(is_held_out), trained_model, is_markup=False, **columns
    )
    assert (
        result.agg(F.avg((F.col("id") == F.col("lang")).cast("int"))).first()[0] >= 0.97
    )


def test_accuracy_on_sample_pages(spark, small_dir):
    rows = languages(spark, small_dir).collect()
    url_langs = {
        row["page_id"]: row["url"].split("/")[3]
        for row in read_sample_rows(small_dir, "pages")
    }
    is_correct = [
        row.lang == url_langs[row.page_id] for row in rows if row.doc_id is None
    ]
    assert len(is_correct) == len(url_langs) and sum(is_correct) >= 0.95 * len(
        url_langs
    )
    assert len(rows) == len(url_langs) + len(read_sample_rows(small_dir, "documents"))
