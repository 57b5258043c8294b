"""Tests for toxicity, language ID and language model scores on held-out and edge-case documents."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from macrotide.llm import queries
from macrotide.llm.language_id import identify_languages, train_language_classifier
from macrotide.llm.lm_scoring import ModelConfig, score_documents
from macrotide.llm.lm_vocabulary import Vocabulary, count_tokens
from macrotide.llm.samples import collect_balanced_sample
from macrotide.llm.tables import read_table
from macrotide.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparison import collect_sorted_rows, to_pandas
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, invented_words

WORDS = invented_words(0, 300)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def collect_scores(df):
    return [score for _, score in collect_sorted_rows(df, "doc_id", "score")]


@pytest.fixture(scope="module")
def rudeness(spark):
    """Toxicity model trained on a synthetic language whose toxic words all start with "grumbl"."""
    rng, texts = Random(0), []
    for doc_id in range(200):
        words = rng.choices(WORDS, k=rng.randint(5, 150))
        for suffix in invented_words(doc_id, rng.randint(1, 3) * (doc_id % 4 == 0)):
            words.insert(rng.randint(0, len(words)), f"grumbl{suffix[:2]}")
        texts.append(" ".join(words))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (999, 1)]
    return train_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_detects_unseen_toxic_word_anywhere_in_long_text(spark, rudeness):
    clean_text = " ".join(Random(1).choices(WORDS, k=50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        f"{clean_text} *GRUMBLISH*",
        f"grumblé {clean_text}",
        "you grumbler",
    ]
    scores = collect_scores(score_toxicity(make_documents_df(spark, texts), rudeness))
    assert 0 <= min(scores) and max(scores[:-3]) < 0.3 and 0.7 < min(scores[-3:]) <= 1


def test_drops_only_toxic_rows_with_null_or_duplicate_ids(spark, rudeness):
    documents_df = make_documents_df(
        spark, ["grumbler", "x", "x", None, "grumbler"], [1, 1, 1, None, None]
    )
    clean_df = drop_toxic(documents_df, rudeness)
    assert clean_df.columns == documents_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "x"),
        (1, "x"),
    ]


def test_single_class_training_data_gives_neutral_scores(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = train_toxicity(documents_df, make_labels_df(spark, [(3, 1), (4, 1)]))
    assert set(collect_scores(score_toxicity(documents_df, model))) == {0.5}


def test_language_classifier_trains_on_all_parts_of_text(spark):
    # Two synthetic languages whose words appear only after a long numeric prefix.
    numeric_prefix = "12.5 " * 4000
    text_by_lang = {"aa": "kala mika lomi " * 15, "bb": "zurt brez trub " * 15}
    rows = [
        (lang, f"{numeric_prefix}{page} {text}")
        for lang, text in text_by_lang.items()
        for page in range(3)
    ]
    classifier = train_language_classifier(
        spark.createDataFrame(rows, "lang string, text string")
    )
    languages, scores = classifier.predict(pa.array(list(text_by_lang.values())))
    assert languages.to_pylist() == list(text_by_lang) and min(scores.to_pylist()) > 0.9


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, larger_sample_dir
):
    scores_df = queries.toxicity_scores(spark, larger_sample_dir).where("held_out")
    rows = to_pandas(
        scores_df.join(read_table(spark, larger_sample_dir, "labels"), "doc_id")
    )
    flagged_rate = rows.groupby("toxic").predicted.mean()
    assert flagged_rate[1] >= 0.8 and flagged_rate[0] <= 0.03


def test_balanced_sample_respects_limits_and_ignores_partitioning(spark):
    label = F.when(F.col("id") % 50 == 0, "rare").when(F.col("id") % 50 > 1, "common")
    examples_df = spark.range(1000, 3000).select(
        label.alias("label"), F.hex("id").alias("text")
    )
    sample = collect_balanced_sample(examples_df, max_rows=20, max_bytes=1000)
    assert sorted(sample["label"].to_pylist()) == ["common"] * 10 + ["rare"] * 10
    assert (
        collect_balanced_sample(examples_df.union(examples_df).repartition(3), 20, 1000)
        == sample
    )
    assert len(collect_balanced_sample(examples_df, max_rows=20, max_bytes=24)) == 8


def test_language_id_accuracy_on_held_out_documents(spark, larger_sample_dir):
    predictions_df = queries.document_languages(spark, larger_sample_dir).where(
        "held_out"
    )
    rows = to_pandas(
        predictions_df.join(read_table(spark, larger_sample_dir, "documents"), "doc_id")
    )
    assert (rows.lang_pred == rows.lang).mean() >= 0.98 and rows.score.between(
        0, 1
    ).all()


def test_language_id_uses_full_text_and_returns_und_without_letters(spark):
    english = "the cat sat with the other cats "
    german = "die Größe der schönen Bücher "
    rows = [(english, "en"), (german, "de"), (german, None), (None, "fr"), ("12", "es")]
    classifier = train_language_classifier(
        spark.createDataFrame(rows, "text string, lang string")
    )
    texts = [
        None,
        "",
        "12 … 🙂",
        "THE CATS",
        "THE CATS",
        english * 2000 + german * 9000,
    ]
    result = identify_languages(
        make_documents_df(spark, texts, [None, 1, 2, 3, 3, 4]), classifier
    )
    _, languages, scores = zip(*collect_sorted_rows(result))
    assert languages == ("und", "und", "und", "en", "en", "de")
    assert scores[:3] == (0, 0, 0) and scores[5] == pytest.approx(0.83, abs=0.03)


def test_language_model_beats_unigram_baseline_on_held_out_text(
    spark, larger_sample_dir
):
    documents_df = read_table(spark, larger_sample_dir, "documents")
    config = ModelConfig(
        listed_tokens=2000, shard_tokens=100_000, warm_up_tokens=100_000
    )
    rows = to_pandas(
        score_documents(documents_df, F.col("doc_id") % 7 == 0, config).where(
            "held_out"
        )
    )
    assert (rows.score - rows.base_score).sum() / rows.n_tokens.sum() > 0.2
    assert (rows.score > rows.base_score).mean() > 0.95


def test_token_masses_sum_to_symbol_mass(spark):
    words = Random(0).choices(WORDS, range(300), k=3000)
    counts = count_tokens(make_documents_df(spark, [" ".join(words), None]), groups=8)
    vocabulary = Vocabulary.from_counts(counts, own=8, most_listed=20)
    symbols = vocabulary.encode(pa.array([" ".join(sorted(set(words)))]))["symbols"][
        0
    ].as_py()
    smoothed_counts = [words.count(word) + 1 for word in sorted(set(words))] + [2 + 1]
    unseen_mass = vocabulary.masses - np.bincount(
        np.frombuffer(symbols, "<u2"), smoothed_counts, 16
    )
    assert sorted(unseen_mass) == [0] * 8 + [1] * 8


@pytest.mark.usefixtures("everything_is_large")
def test_joins_counts_for_tokens_beyond_listed_tokens_limit(spark):
    long_word = "x" * 100
    texts = [f"a A b c {long_word}", "a", "a", None, f"c {long_word} new"]
    documents_df = make_documents_df(spark, texts, [1, 2, 2, None, 3])
    result = score_documents(
        documents_df, F.col("doc_id") == 3, ModelConfig(classes=2, listed_tokens=2)
    )
    rows = collect_sorted_rows(result)
    assert [row[:5] for row in rows] == [
        (None, False, 1, 1, 11),
        (1, False, 6, 6, 11),
        *[(2, False, 2, 2, 11)] * 2,
        (3, True, 4, 3, 11),
    ]
    assert rows[-1][5] == pytest.approx(math.log10(2 * 2 * 1 * 5 / 17**4))
    assert all(-50 < row[6] < 0 for row in rows)


def test_scores_are_finite_without_training_data(spark):
    rows = to_pandas(
        score_documents(make_documents_df(spark, EDGE_CASE_TEXTS), F.lit(True))
    )
    assert (rows.base_score == 0).all() and (rows.n_known == 0).all()
    assert np.allclose(rows.score / rows.n_tokens, -math.log10(1024), atol=0.05)
