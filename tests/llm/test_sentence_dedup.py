"""Test sentence span deduplication against handwritten cases and a brute-force search."""

from random import Random

import pytest

from macrotide.llm.sentence_dedup import SpanRules, remove_repeated_spans
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, invented_words


def sentence(seed, words=8):
    return " ".join(invented_words(seed, words)).capitalize() + "."


PASSAGE = " ".join([*map(sentence, range(4)), "Él rió.", "No."])


def collect_deduplicated_texts(spark, texts, ids=None, **rules):
    result_df = remove_repeated_spans(
        make_documents_df(spark, texts, ids), SpanRules(**rules)
    )
    return [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]


def test_keeps_only_first_occurrence(spark):
    long_sentence = sentence(9, 55)
    cases = [
        (f"Öne. {PASSAGE} Two. {PASSAGE}", f"Öne. {PASSAGE} Two."),
        (f"Thrée.\n{PASSAGE}\nFour.", "Thrée.\nFour."),
        (f"Five. {PASSAGE}\nSix.", "Five.\nSix."),
        (f"It was pasted {PASSAGE} into a sentence.", "It was pasted into a sentence."),
        (PASSAGE.replace(" ", " \t"), ""),
        (
            f"{sentence(0)} {sentence(1)} Too few.",
            f"{sentence(0)} {sentence(1)} Too few.",
        ),
        (f"Yes. No. Maybe. {long_sentence}", f"Yes. No. Maybe. {long_sentence}"),
        (f"{long_sentence} Seven. Yes. No. Maybe.", "Seven. Yes. No. Maybe."),
    ]
    texts, expected = zip(*cases)
    assert collect_deduplicated_texts(spark, texts) == list(expected)


@pytest.mark.parametrize("large", [False, True])
def test_matches_brute_force_sentence_span_search(spark, request, large):
    if large:
        request.getfixturevalue("everything_is_large")
    rng = Random(0)
    pool = [
        sentence(seed, num_words)
        for seed, num_words in enumerate([1, 1, 2, 3, 4, 5, 6, 7, 9, 11, 16])
    ]
    documents = [rng.choices(pool, k=rng.randint(1, 25)) for _ in range(120)]

    seen, expected = set(), []
    for sentences in documents:
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = " ".join(sentences[start:end])
                if len(span.split()) >= (12 if end - start >= 3 else 20):
                    removed.update(range(start, end) if span in seen else ())
                    seen.add(span)
        expected.append(
            " ".join(s for index, s in enumerate(sentences) if index not in removed)
        )
    texts = list(map(" ".join, documents))
    assert (
        texts
        != expected
        == collect_deduplicated_texts(spark, texts, min_words=12, enough_words=20)
    )


def test_removes_entire_passage_that_starts_and_ends_mid_sentence(spark):
    texts, expected = [], []
    for num_words in (9, 18, 28, 40, 200):
        source = " ".join(
            sentence(1000 * num_words + index, num_words) for index in range(9)
        )
        passage = " ".join(source.split()[5:56])
        prefix = sentence(num_words)[:-1]
        suffix = sentence(num_words + 1).lower()
        texts += [source, f"{prefix} {passage} {suffix}"]
        expected += [source, f"{prefix} {suffix}"]
    assert collect_deduplicated_texts(spark, texts) == expected


@pytest.mark.parametrize("large", [False, True])
def test_matches_brute_force_word_window_search(spark, request, large):
    if large:
        request.getfixturevalue("everything_is_large")
    rng = Random(0)
    pool = [*invented_words(0, 900), *["é", "b", "c"] * 30, *["a"] * 70]
    seen, texts, expected = set(), [], []
    for doc_id in range(80):
        words = [f"text{doc_id}"]
        for offset in rng.choices(range(len(pool)), k=rng.randint(0, 4)):
            words += pool[offset : offset + rng.choice([10, 49, 50, 51, 80, 300])]
        removed = set()
        for start in range(len(words) - 49):
            window = tuple(words[start : start + 50])
            removed.update(range(start, start + 50) if window in seen else ())
            seen.add(window)
        texts.append(" ".join(words))
        expected.append(
            " ".join(word for index, word in enumerate(words) if index not in removed)
        )
    assert texts != expected == collect_deduplicated_texts(spark, texts)


def test_preserves_edge_case_texts_and_other_columns(spark):
    long_text = " ".join(map(sentence, range(100, 40_000)))
    documents_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, long_text])
    assert collect_sorted_rows(
        remove_repeated_spans(documents_df)
    ) == collect_sorted_rows(documents_df)


def test_null_ids_rank_last_and_duplicate_rows_get_same_result(spark):
    actual = collect_deduplicated_texts(spark, [PASSAGE] * 5, [None, 4, 4, 9, 9])
    assert actual == ["", PASSAGE, PASSAGE, "", ""]
