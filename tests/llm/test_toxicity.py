"""Test the string kernel against a reference and the classifier on unseen text. The toxic examples are synthetic."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boutframe.llm import toxicity
from boutframe.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED,
    SUBSEQUENCE_LENGTH,
    LandmarkIndex,
)
from tests.helpers import values
from tests.llm.made_up_text import generate_text

INSULTS = ["nitwit", "blockhead", "dunce", "numbskull"]
WORD = st.text("abcé", min_size=2, max_size=9)


def subsequence_weights(word, max_skipped=MAX_SKIPPED):
    padded, weights = f"^{word}$", Counter()
    for positions in combinations(range(len(padded)), SUBSEQUENCE_LENGTH):
        if (
            skipped := positions[-1] - positions[0] + 1 - SUBSEQUENCE_LENGTH
        ) <= max_skipped:
            weights["".join(padded[i] for i in positions)] += DECAY**skipped
    return {
        subseq: weight / math.hypot(*weights.values())
        for subseq, weight in weights.items()
    }


@settings(deadline=None)
@given(WORD, WORD, st.integers(0, 7))
def test_kernel_sums_over_common_subsequences(word, landmark, max_skipped):
    a = subsequence_weights(word, max_skipped)
    b = subsequence_weights(landmark, max_skipped)
    (block,) = LandmarkIndex(["other", landmark], max_skipped).similarities(["x", word])
    assert block[1, 1] == pytest.approx(
        sum(weight * b.get(subseq, 0) for subseq, weight in a.items())
    )


def test_matches_exact_kernel_svm_when_all_words_are_landmarks():
    def compute_kernel_matrix(rows, columns):
        rows, columns = (
            [subsequence_weights(word) for word in words] for words in (rows, columns)
        )
        dot_products = [
            [
                sum(weight * b.get(subseq, 0) for subseq, weight in a.items())
                for b in columns
            ]
            for a in rows
        ]
        return (
            np.array(dot_products) ** toxicity._KERNEL_DEGREE + 1
        )  # The constant accounts for the bias term

    clean_words = sorted(set(generate_text(40, 1).split()))
    words = INSULTS + clean_words
    labels = np.repeat([1, -1], [len(INSULTS), len(clean_words)])
    dual = (
        compute_kernel_matrix(words, words) * np.outer(labels, labels)
        + np.eye(len(words)) / toxicity._SVM_PENALTY
    )
    alphas = np.zeros(len(words))
    for i in list(range(len(words))) * 500:
        alphas[i] = max(0, alphas[i] + (1 - dual[i] @ alphas) / dual[i, i])
    eval_words = [*words, "nitxwit", "blockheads", *generate_text(20, 2).split()]
    svm = toxicity._fit_kernel_svm(
        Counter(INSULTS), clean_words, len(words), MAX_SKIPPED
    )
    assert svm.margins(eval_words) == pytest.approx(
        compute_kernel_matrix(eval_words, words) @ (alphas * labels), abs=0.01
    )


@pytest.fixture(scope="module")
def model():
    toxic_texts = [
        f"{generate_text(4, seed)} {INSULTS[seed % 4]} {generate_text(3, -seed)}."
        for seed in range(1_000, 1_120)
    ]
    return toxicity.fit(
        toxic_texts, [generate_text(8, seed) for seed in range(600)], landmarks=100
    )


@pytest.mark.parametrize(
    "insult",
    ["NITWIT!", "blocxkhead", "numbsskull", "d.u.n.c.e", "n i t w i t", "you,dunce"],
)
def test_detects_obfuscated_insults_in_short_and_long_texts(model, insult):
    assert (
        min(
            model.text_margins(
                [
                    insult,
                    f"{generate_text(3_000, 5_000)} {insult} {generate_text(9, 5_001)}",
                ],
                {},
            )
        )
        > 0
    )


@pytest.mark.parametrize("before", [0, 199, 10_000])
@pytest.mark.parametrize("between", [0, 198])
def test_surrounding_clean_text_does_not_change_passage_margin(model, before, between):
    window_only_model = model._replace(lone_margin=math.inf)
    passage = f"nitwit {generate_text(between, 1)} dunce"
    passage_margin, document_margin = window_only_model.text_margins(
        [passage, f"{generate_text(before, 2)} {passage} {generate_text(10_000, 3)}"],
        {},
    )
    assert document_margin == passage_margin > 0


def test_borderline_words_in_separate_windows_are_not_flagged(model):
    window_only_model = model._replace(lone_margin=math.inf)
    assert (
        max(
            window_only_model.text_margins(
                ["nitwit", f"nitwit {generate_text(199, 1)} dunce"], {}
            )
        )
        < 0
    )


def test_unseen_clean_texts_are_not_flagged(model):
    assert (
        max(
            model.text_margins(
                [generate_text(200, seed) for seed in range(2_000, 2_100)], {}
            )
        )
        < 0
    )


def test_scores_edge_case_documents(docs_of, model):
    texts = [
        "you dunce",
        None,
        "",
        " ?! ",
        "x" * 200_000,
        f"{generate_text(100_000, 1)} nitwit",
    ]
    rows = values(
        toxicity.score_documents(docs_of(texts), model), "doc_id", "score", "predicted"
    )
    assert [predicted for _, _, predicted in rows] == [1, 0, 0, 0, 0, 1]
    assert [score for _, score, _ in rows[1:4]] == [0, 0, 0]
    assert toxicity.score_documents(docs_of([]), model).collect() == []


def test_labels_only_toxic_sentences_of_toxic_documents(docs_of, table_of):
    toxic_sentences = [
        f"{generate_text(3, seed)} nitwit {generate_text(2, seed + 500)}."
        for seed in range(12)
    ]
    texts = [
        f"{generate_text(6, 100 + i)}. {sentence}\n{generate_text(5, 200 + i)}"
        for i, sentence in enumerate(toxic_sentences)
    ]
    texts += [
        *(f"{generate_text(7, seed)}." for seed in range(300, 400)),
        None,
        "unlabelled",
    ]
    labels = [(doc_id, int(doc_id < 12)) for doc_id in range(113)] + [
        (0, 0),
        (113, None),
        (None, 1),
        (999, 1),
    ]
    labelled_df = toxicity.label_sentences(
        docs_of(texts), table_of(labels, doc_id=pa.int64(), toxic=pa.int32())
    )
    expected = [(False, text) for text in texts[12:112]] + [
        (True, sentence) for sentence in toxic_sentences
    ]
    assert values(labelled_df, "toxic", "sentence") == sorted(expected)


def test_model_trained_without_labels_flags_nothing(docs_of, table_of):
    sentences_df = toxicity.label_sentences(
        docs_of([]), table_of([], doc_id=pa.int64(), toxic=pa.int32())
    )
    assert max(toxicity.train(sentences_df).text_margins(["you dunce", ""], {})) < 0


def test_training_excludes_held_out_labels(docs_of, table_of, monkeypatch):
    monkeypatch.setattr(toxicity, "label_sentences", lambda docs, labels: labels)
    monkeypatch.setattr(toxicity, "train", lambda labels: values(labels, "doc_id"))
    labels_df = table_of(
        [(doc_id, doc_id % 2) for doc_id in range(50)],
        doc_id=pa.int64(),
        toxic=pa.int32(),
    )
    training_ids = toxicity.train_on_documents(docs_of([]), labels_df)
    assert training_ids == [
        (doc_id,) for doc_id in range(50) if zlib.crc32(str(doc_id).encode()) % 5
    ]


def test_train_respects_max_skipped_and_window_words(table_of):
    labelled_rows = [
        (f"{generate_text(4, seed)} {INSULTS[seed % 4]}", True) for seed in range(40)
    ]
    labelled_rows += [(generate_text(8, seed), False) for seed in range(200)]
    sentences_df = table_of(labelled_rows, sentence=pa.string(), toxic=pa.bool_())
    classifier = toxicity.train(
        sentences_df, landmarks=50, max_skipped=4, window_words=3
    )._replace(lone_margin=99)
    near_margin, far_margin = classifier.text_margins(
        ["nitwit ba dunce", "nitwit ba ba dunce"], {}
    )
    assert near_margin > 0 > far_margin and classifier.landmarks.max_skipped == 4
