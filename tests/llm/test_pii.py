"""Tests for PII detection against reference regexes, and for quasi-identifier redaction with known term frequencies.

All addresses, numbers and names are synthetic.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from boutframe.llm.pii import TERM_KINDS, find_entities, sanitise
from tests.helpers import values
from tests.llm.made_up_text import generate_text


def find_entity_texts(text, kind):
    return [
        text[span.start : span.end] for span in find_entities(text) if span.kind == kind
    ]


def redact_rare_words(text, corpus):
    """Return the expected sanitised form of capitalised words that co-occur with an entity unique to one document."""
    tokenized_docs = [re.findall(r"\w+", (doc or "").lower()) for doc in corpus]
    doc_freqs = Counter(
        term
        for words in tokenized_docs
        for term in {*words, *(f"{word[:2]}*" for word in words)}
    )
    safe_terms = {
        term for term, count in doc_freqs.items() if count >= len(corpus) ** 0.2
    }
    candidates = ((word, f"{word[:2].lower()}*") for word in text.split())
    return [
        next((term for term in forms if term.lower() in safe_terms), "[REMOVED]")
        for forms in candidates
    ]


@given(
    st.lists(
        st.sampled_from([*"a@._- ", "b.c", "1.", "25", "007", "256."]), max_size=25
    ).map("".join)
)
def test_email_and_ip_detection_matches_reference_regexes(text):
    assert find_entity_texts(text, "email") == re.findall(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text
    )
    ip_candidates = re.findall(r"[0-9]+(?:\.[0-9]+){3}", text)
    assert find_entity_texts(text, "ip") == [
        match for match in ip_candidates if max(map(int, match.split("."))) <= 255
    ]


@pytest.mark.parametrize(
    ("text", "kind", "expected"),
    [
        ("pay 4111 1111-1111 1111.", "card", ["4111 1111-1111 1111"]),
        ("378282246310005", "card", ["378282246310005"]),
        ("4111 1111 1111 1112", "card", []),
        ("4111 1111 1111 1111 0000", "card", []),
        ("call +1 (017) 555-0100.", "phone", ["+1 (017) 555-0100"]),
        ("+1 555-0100", "phone", []),
        ("+1234567890123456", "phone", []),
    ],
)
def test_card_and_phone_validation_applies_to_full_match(text, kind, expected):
    assert find_entity_texts(text, kind) == expected


@given(
    st.lists(
        st.sampled_from(
            [*"+(). -x0", "4111 1111", "1111-1111", "378282246310005", "18"]
        )
    ).map("".join)
)
def test_card_and_phone_detection_matches_reference_regexes_and_validation(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    cards = re.findall(r"[0-9](?:[ -]?[0-9])+", text)
    phones = re.findall(r"\+[0-9][ ().0-9-]+[0-9]", text)
    assert find_entity_texts(text, "card") == [
        match
        for match in cards
        if 14 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match))
    ]
    assert find_entity_texts(text, "phone") == [
        match for match in phones if 10 <= len(extract_digits(match)) <= 15
    ]


def test_long_character_runs_are_not_rescanned():
    assert find_entities(f"{'9' * 300_000}.1.1.1 {'a' * 300_000}@") == {}


def test_generalises_or_removes_quasi_identifiers_only_in_documents_with_entity(
    docs_of,
):
    with_entity = [
        f"😀 the Yyrkson of Bavaria, y@example.com {generate_text(12, seed)} Yyrkson"
        for seed in range(3)
    ]
    without_entity = [f"the {generate_text(30, seed)} of ba" for seed in range(3, 300)]
    names = generate_text(100_000, 0).title()
    edge_cases = [
        "Yyrkson alone",
        "Once 10.0.0.1 +49 4111 1111 1111 10",
        None,
        "",
        f"{names} 10.0.0.2",
    ]
    rows = values(
        sanitise(docs_of(with_entity + edge_cases + without_entity)),
        "doc_id",
        "text",
        "spans",
    )

    assert (
        rows[0][1]
        == f"😀 the [REMOVED] of ba*, [EMAIL] {generate_text(12, 0)} [REMOVED]"
    )
    first_spans = [tuple(span.values()) for span in rows[0][2][:3]]
    assert first_spans == [
        ("removed", 6, 13),
        ("generalised", 17, 24),
        ("email", 26, 39),
    ]
    fully_redacted = "[REMOVED] [IP] +[REMOVED] [REMOVED] [REMOVED] [REMOVED] [REMOVED]"
    assert [text for _, text, _ in rows[3:7]] == [
        "Yyrkson alone",
        fully_redacted,
        "",
        "",
    ]
    assert rows[7][1].split(" ") == [
        *redact_rare_words(names, with_entity + edge_cases + without_entity),
        "[IP]",
    ]
    assert [(text, spans) for _, text, spans in rows[8:]] == [
        (text, []) for text in without_entity
    ]


def test_redacts_quasi_identifier_regardless_of_distance_from_entity(docs_of):
    filler = "and so on " * 500
    texts = [
        f"Yyrkson {filler}y@example.com",
        f"y@example.com {filler}Yyrkson",
        *[filler] * 30,
    ]
    rows = values(sanitise(docs_of(texts)), "doc_id", "text")
    assert [text for _, text in rows] == [
        f"[REMOVED] {filler}[EMAIL]",
        f"[EMAIL] {filler}[REMOVED]",
        *texts[2:],
    ]


def test_term_inside_entity_counts_as_cooccurrence(docs_of):
    texts = [
        "ask Yyrkson yyrkson@example.com",
        *["ask yyrkson@example.com"] * 5,
        *["ask"] * 30,
    ]
    assert values(sanitise(docs_of(texts)), "doc_id", "text")[0] == (
        0,
        "ask [REMOVED] [EMAIL]",
    )


def test_redacts_term_only_below_document_frequency_threshold(docs_of):
    # An entity in 2 of 100 documents is disclosed by terms that occur in fewer than 2 * 50 ** 0.2 = 4.4 documents.
    texts = [
        *["four nine y@example.com 10.0.0.1"] * 2,
        *["four nine"] * 2,
        "nine",
        *["other"] * 95,
    ]
    rows = values(sanitise(docs_of(texts)), "doc_id", "text")
    assert [text for _, text in rows] == [
        *["[REMOVED] nine [EMAIL] [IP]"] * 2,
        *texts[2:],
    ]


def test_redacts_names_but_not_other_rare_words_for_single_document_entity(docs_of):
    texts = [
        "write politely to ann Yyrkson at ann@example.com",
        *["write to us at home"] * 30,
    ]
    rows = values(sanitise(docs_of(texts)), "doc_id", "text")
    assert [text for _, text in rows] == [
        "write politely to [REMOVED] [REMOVED] at [EMAIL]",
        *texts[1:],
    ]


def test_redacted_terms_match_brute_force_pmi(docs_of):
    rng = random.Random(0)
    token_groups = [
        [f"{i}@example.com", f"10.0.0.{i}", *(f"{letter}x{i}" for letter in "abcDE")]
        for i in range(40)
    ]
    texts = [
        " ".join(
            [*rng.sample(rng.choice(token_groups), 4), *rng.choice(token_groups)[2:3]]
        )
        for _ in range(150)
    ]
    postings = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for token in text.split():
            postings[token].add(doc_id)

    def is_quasi_identifier(word, entity):
        joint_count = len(postings[word] & postings[entity])
        self_information = math.log(len(texts) / len(postings[entity]))
        is_candidate = (
            joint_count >= 2 if len(postings[entity]) >= 2 else not word.islower()
        )
        return (
            is_candidate
            and self_information + math.log(joint_count / len(postings[word]))
            > 0.8 * self_information
        )

    def find_quasi_identifiers(tokens):
        entities = [token for token in tokens if "." in token]
        return [
            word
            for word in tokens
            if "." not in word
            and any(is_quasi_identifier(word, entity) for entity in entities)
        ]

    redacted = [
        [
            texts[doc_id][span["start"] : span["end"]]
            for span in spans
            if span["kind"] in TERM_KINDS
        ]
        for doc_id, spans in values(sanitise(docs_of(texts)), "doc_id", "spans")
    ]
    assert sum(map(len, redacted)) > 50 and redacted == [
        find_quasi_identifiers(text.split()) for text in texts
    ]


def test_empty_input_returns_no_rows(docs_of):
    assert sanitise(docs_of([])).collect() == []
