"""Test the language identifier and the toxicity classifier chain on unseen documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_dataframe,
    make_edge_case_documents,
    random_text,
    read_sample_rows,
    words,
)
from weekledger.llm.corpus import DOCUMENTS, LABELS
from weekledger.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_identifier,
)
from weekledger.llm.linear import draw_sample
from weekledger.llm.queries import predicted_languages, toxicity_scores
from weekledger.llm.toxicity import (
    classify_documents,
    train_classifier_chain,
    word_features,
)

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "ska hav den og ø til",
    "sv": "ska hav den och ö till",
    "nb": "ska hav den ikke å til",
    "es": "la que de ción ñ los",
    "pt": "la que de ção nh os",
    "zh": "中 文 的 是 不 了",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def random_language_text(language: str, seed: int, num_words: int = 30) -> str:
    return " ".join(words(seed, num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, random_language_text(language, n), language)
        for n, language in enumerate(list(SYLLABLES) * 40)
    ]
    edge_cases = [
        (900, None, "da"),
        (901, "", "xx"),
        (902, "text", None),
        (None, "text", "yy"),
        rows[0],
    ]
    return train_identifier(
        make_dataframe(spark, rows + edge_cases, LABELLED_SCHEMA), sample_size=150
    )


def test_classifies_by_family_then_one_vs_one_within_family(identifier):
    assert identifier.between.classes == ["Germanic", "Romance", "zh"]
    assert [len(classifier.machines) for classifier in identifier.within.values()] == [
        3,
        1,
        0,
    ]
    true_labels = list(SYLLABLES) * 20
    languages, scores = identifier.predict(
        pa.array(
            [
                random_language_text(language, -n)
                for n, language in enumerate(true_labels, 1)
            ]
        )
    )
    assert languages.tolist() == true_labels and 0.8 < scores.min() <= scores.max() <= 1


def test_predicts_language_only_for_texts_with_letters(spark, identifier):
    docs = [
        *make_edge_case_documents(),
        (
            1,
            f"{random_language_text('es', 1, 2000)} {random_language_text('sv', 1, 60_000)}",
        ),
        (2, "\U0001f600 € 1"),
    ]
    predictions = identify_languages(make_dataframe(spark, docs), identifier).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in docs
    ] and predictions[-2].lang_pred == "sv"
    for row, (_, text) in zip(predictions, docs):
        assert (
            row.lang_pred in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else row[1:] == ("und", 0)
        )


def test_language_filter_drops_rejected_rows_and_sets_lang(spark, identifier):
    rows = [
        (1, random_language_text("pt", 1), "es"),
        (None, random_language_text("zh", 2), None),
        (3, "123", "es"),
        (4, None, None),
    ]
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    actual = filter_by_language_score(
        make_dataframe(spark, rows, LABELLED_SCHEMA), identifier
    ).collect()
    assert actual == [
        (1, rows[0][1], "pt", *extra_values),
        (None, rows[1][1], "zh", *extra_values),
    ]


def test_untrained_identifier_predicts_undetermined_and_keeps_valid_text(spark):
    untrained = train_identifier(make_dataframe(spark, [], LABELLED_SCHEMA))
    docs = make_dataframe(spark, [(1, "text", "en"), (2, "", "en")], LABELLED_SCHEMA)
    assert identify_languages(docs, untrained).collect() == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert filter_by_language_score(docs, untrained).select(
        "doc_id", "lang"
    ).collect() == [(1, "en")]
    assert identify_languages(make_dataframe(spark, []), untrained).collect() == []


def test_predicts_held_out_languages_without_label_leakage(spark, medium_tables):
    true_labels = dict(read_sample_rows(medium_tables, "documents", "doc_id", "lang"))
    mislabel_expr = "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    docs = DOCUMENTS.read(spark, medium_tables).selectExpr(
        "doc_id", "text", mislabel_expr
    )
    predictions = (
        predicted_languages(spark, {"documents": docs}).filter("held_out").collect()
    )
    assert (
        len(predictions) > 200
        and np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.98
    )


def test_sample_caps_size_oversamples_rare_labels_and_reweights(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'some words' AS text")
    sample = draw_sample(
        docs, docs.selectExpr("doc_id", "doc_id < 20 AS rare"), word_features, size=100
    )
    is_rare = sample.labels["rare"].to_numpy()
    assert (len(is_rare), is_rare.sum(), sample.importance[is_rare].sum()) == (
        100,
        20,
        20,
    )
    assert sample.importance.sum() == pytest.approx(2000)


def remark(seed: int) -> tuple[str, int, int, int]:
    """Generate a synthetic comment with three binary labels: random noise, insult and threat (implies insult)."""
    rng = random.Random(seed)
    has_insult = rng.random() < 0.3
    has_warning = rng.random() < 0.5
    signal_words = [f"rude{rng.randrange(20)}" for _ in range(3 * has_insult)] + [
        "beware"
    ] * has_warning
    return (
        " ".join([random_text(seed, 30), *signal_words]),
        rng.randrange(2),
        int(has_insult),
        int(has_insult and has_warning),
    )


@pytest.fixture(scope="module")
def chain(spark):
    comments = [(seed, *remark(seed)) for seed in range(900)]
    labels = [
        (seed, noise, insult, threat if seed % 5 else None)
        for seed, _, noise, insult, threat in comments
    ]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (9001, 0, 0, 0),
        (9008, 0, 0, 0),
        (9002, None, None, None),
        (5555, 1, 1, 1),
    ]
    docs = make_dataframe(
        spark, [row[:2] for row in comments] + make_edge_case_documents(100)
    )
    labels = make_dataframe(
        spark, labels, "doc_id long, coin int, insult int, threat int"
    )
    return train_classifier_chain(docs, labels, ["coin", "insult", "threat"])


def test_chain_weights_upstream_predictions_by_out_of_fold_signal(chain):
    texts, _, insult_labels, threat_labels = zip(*map(remark, range(1000, 1300)))
    _, insult_probs, threat_probs = chain.predict(pa.array(texts))
    assert (
        np.mean((insult_probs > 0.5) == insult_labels) > 0.98
        and np.mean((threat_probs > 0.5) == threat_labels) > 0.95
    )
    noise_weight, insult_weight = chain.links["threat"].dense_weights
    assert insult_weight > 3 * abs(noise_weight)


def test_detects_unseen_insult_variants_by_stem(spark):
    # The insult is synthetic, and each text that contains it uses a different suffix.
    rows = [
        (n, f"{random_text(n, 30)} {f'grümpf{n}' * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(400)
    ]
    train_df = make_dataframe(spark, rows[:300], "doc_id long, text string, toxic int")
    _, texts, true_labels = zip(*rows[300:])
    (probabilities,) = train_classifier_chain(train_df, train_df, ["toxic"]).predict(
        pa.array(texts)
    )
    assert (probabilities > 0.5).tolist() == list(true_labels)


def test_overfit_upstream_classifier_gets_low_weight(spark):
    rows = [(seed, *remark(seed)[:2]) for seed in range(600)]
    docs = make_dataframe(spark, rows, "doc_id long, text string, coin int").selectExpr(
        "*", "coin AS same_coin"
    )
    assert (
        train_classifier_chain(docs, docs, ["coin", "same_coin"])
        .links["same_coin"]
        .dense_weights[0]
        < 1
    )


def test_chain_scores_edge_cases_and_returns_zero_for_blank_text(spark, chain):
    docs = make_edge_case_documents()
    predictions = classify_documents(make_dataframe(spark, docs), chain).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in docs]
    assert all(0 <= row.insult_probability < 0.5 for row in predictions)
    assert [row[1:] for row in predictions[:3]] == [(0, 0, 0)] * 3


def test_untrained_chain_predicts_neutral_probability(spark):
    untrained = train_classifier_chain(
        make_dataframe(spark, []),
        make_dataframe(spark, [], "doc_id long, toxic int"),
        ["toxic"],
    )
    assert classify_documents(
        make_dataframe(spark, [(1, "text")]), untrained
    ).collect() == [(1, 0.5)]
    assert classify_documents(make_dataframe(spark, []), untrained).collect() == []


def test_flags_held_out_toxic_documents(spark, large_tables):
    true_labels = {
        doc_id: toxic
        for doc_id, toxic in read_sample_rows(large_tables, "labels", "doc_id", "toxic")
        if doc_id % 3 == 0
    }
    labels = LABELS.read(spark, large_tables).filter("doc_id % 3 > 0")
    source = {"documents": f"{large_tables}/documents", "labels": labels}
    predictions = dict(
        toxicity_scores(spark, source).select("doc_id", "toxic").collect()
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in true_labels.items() if toxic])
        > 0.9
    )
    assert (
        np.mean(
            [predictions[doc_id] for doc_id, toxic in true_labels.items() if not toxic]
        )
        < 0.005
    )
