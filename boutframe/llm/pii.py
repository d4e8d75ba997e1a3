"""Redact PII and the terms that disclose it, using C-sanitisation (Sánchez and Batet, JASIST 2016).

Regexes detect the protected entities: e-mail and IP addresses, card and phone numbers. Masking an entity is not
enough if another word in the document, such as a surname, occurs almost exclusively with it. An entity ``c``
carries ``-log p(c)`` bits of information, of which a term ``t`` discloses ``log p(c, t) / (p(c) p(t))``, their
pointwise mutual information. Probabilities are relative document frequencies over the whole corpus. A term above
the disclosure threshold is generalised to its prefix, or removed if the prefix is also disclosive.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import filterfalse
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import to_record_batch, iter_rows
from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    select_document_texts,
    repartition_if_small,
    store,
)
from boutframe.operators.joins import lookup
from boutframe.scratch import release

_WORD = re.compile(r"\w+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_GENERALISED_PREFIX_LENGTH = 2
_MAX_COUNTED_TERMS = 300_000
_LUHN_DOUBLES = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def _parse_email(match: re.Match) -> str | None:
    return match[1] and match[0].lower()


def _parse_ip(match: re.Match) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return (
        ".".join(octets)
        if match[1] and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(match: re.Match) -> str | None:
    digits = _NOT_DIGITS.sub("", match[0])
    luhn_digits = digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLES)
    return (
        digits
        if 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        else None
    )


def _parse_phone(match: re.Match) -> str | None:
    digits = _NOT_DIGITS.sub("", match[0])
    return digits if 10 <= len(digits) <= 15 else None


# Maps each entity kind to its regex and a parser that normalises or rejects a match. The first two patterns also
# consume character runs that do not form an entity, which keeps the search linear in the length of the run.
_DETECTORS: dict[str, tuple[re.Pattern, Callable[[re.Match], str | None]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        _parse_email,
    ),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), _parse_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _parse_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _parse_phone),
}
ENTITY_KINDS = tuple(_DETECTORS)
TERM_KINDS = ("generalised", "removed")

_MENTION_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(("entities", "names", "others"), pa.list_(pa.string()))
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SANITISED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "spans": pa.list_(_SPAN_TYPE)}
)


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.8, *, min_documents: int = 2
) -> DataFrame:
    """Return ``(doc_id, text, spans)`` for every document, with entities masked and disclosive terms redacted.

    A term and an entity co-occur if a document contains both, regardless of its length. The term is disclosive if
    they co-occur in at least ``min_documents`` documents and it reveals more than the fraction ``max_disclosure`` of
    the entity's information. It is then redacted throughout those documents. Documents without entities are unchanged.

    An entity found in fewer than ``min_documents`` documents is scored against the terms common to all of them.
    At such low counts a name is indistinguishable from any other rare word, so only possible names are considered:
    words that are not always lowercase in the document, and words that are part of an entity.

    ``spans`` refer to the input text and are ordered by start, then by kind. Null text is treated as empty, and
    empty input returns no rows. See :func:`~boutframe.llm.corpus.select_document_texts` for how null ids, duplicate
    ids and extra columns are handled.
    """
    texts = select_document_texts(docs)
    mentions = store(_extract_mentions(texts))
    pii_doc_ids = store(mentions.select("doc_id"))
    disclosive_terms = _find_disclosive_terms(
        texts, mentions, max_disclosure, min_documents
    )
    release(mentions)

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = iter_rows(batch, "doc_id", "text", "terms")
            yield to_record_batch(
                [
                    (doc_id, *_redact_text(text, set(terms or ())))
                    for doc_id, text, terms in rows
                ],
                _SANITISED_SCHEMA,
            )

    with_terms = join_with_auto_broadcast(texts, pii_doc_ids, how="left_semi").join(
        disclosive_terms, "doc_id", "left"
    )
    redacted = with_terms.mapInArrow(
        redact_batches, from_arrow_schema(_SANITISED_SCHEMA)
    )
    return redacted.union(
        join_with_auto_broadcast(texts, pii_doc_ids, how="left_anti").withColumn(
            "spans", F.array()
        )
    )


def find_entities(text: str) -> dict[Span, str]:
    """Return the protected entities in a text, ordered by start. Only spans of different kinds can overlap."""
    entities = {
        Span(kind, *match.span()): f"{kind}:{entity}"
        for kind, (pattern, parse) in _DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if (entity := parse(match))
    }
    return dict(sorted(entities.items(), key=lambda item: item[0].start))


def _generalise(term: str) -> str:
    """Return the wildcard term that represents all words with the same prefix."""
    return term[:_GENERALISED_PREFIX_LENGTH] + "*"


def _extract_terms(text: str) -> set[str]:
    """Return a text's distinct lowercased words, including those inside entities, and their generalised forms."""
    words = set(map(str.lower, _WORD.findall(text)))
    return words.union(
        map(_generalise, {word[:_GENERALISED_PREFIX_LENGTH] for word in words})
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, entities, names, others)`` for each document that contains an entity.

    ``names`` holds the terms that may be names, and ``others`` holds the remaining terms.
    """

    def split_terms(text: str, entities: set[str]) -> tuple[list[str], list[str]]:
        terms = _extract_terms(text)
        names = terms & _extract_terms(
            " ".join([*entities, *filterfalse(str.islower, _WORD.findall(text))])
        )
        return list(names), list(terms - names)

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, list(entities), *split_terms(text, entities))
                for doc_id, text in iter_rows(batch, "doc_id", "text")
                if (entities := set(find_entities(text).values()))
            ]
            yield to_record_batch(rows, _MENTION_SCHEMA)

    return (
        repartition_if_small(texts)
        .where(F.col("text").rlike("[0-9@]"))
        .mapInArrow(extract_from_batches, from_arrow_schema(_MENTION_SCHEMA))
    )


def _find_disclosive_terms(
    texts: DataFrame, mentions: DataFrame, max_disclosure: float, min_documents: int
) -> DataFrame:
    """Return materialised ``(doc_id, terms)`` rows listing the terms that disclose one of a document's entities.

    A pair's co-occurrence count is at most the smaller of its two document frequencies. Pairs that do not exceed the
    threshold even at that upper bound are pruned, which drops all common words without changing the result.
    """
    num_docs = texts.count()

    def is_disclosive(cooccurrences: Column) -> Column:
        information = F.log2(num_docs / F.col("with_entity"))
        return (
            F.try_divide(
                information + F.log2(cooccurrences / F.col("with_term")), information
            )
            > max_disclosure
        )

    term_counts = store(_count_docs_per_term(texts, mentions))
    unpivoted = mentions.selectExpr(
        "doc_id", "stack(2, true, names, false, others) AS (may_be_name, terms)"
    )
    terms = unpivoted.select(
        "doc_id", "may_be_name", F.explode("terms").alias("term")
    ).join(term_counts, "term")
    entities = store(_count_docs_per_entity(mentions))
    is_candidate = F.col("may_be_name") | (F.col("with_entity") >= min_documents)
    pairs = store(
        terms.join(entities, "doc_id").where(
            is_candidate & is_disclosive(F.least("with_entity", "with_term"))
        )
    )
    pair_counts = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.count("*").alias("with_both")
    )
    has_min_support = F.col("with_both") >= F.least(F.lit(min_documents), "with_entity")
    disclosive_pairs = pair_counts.where(
        has_min_support & is_disclosive(F.col("with_both"))
    ).select("entity", "term")
    matched_pairs = lookup(pairs, disclosive_pairs, ["entity", "term"])
    terms_by_doc = store(
        matched_pairs.groupBy("doc_id").agg(F.collect_set("term").alias("terms"))
    )
    release(term_counts, entities, pairs)
    return terms_by_doc


def _count_docs_per_entity(mentions: DataFrame) -> DataFrame:
    """Return ``(doc_id, entity, with_entity)``, where ``entity`` is a hash of the ids of the documents containing it.

    Entities that occur in exactly the same documents have the same disclosive terms. They are deduplicated, so that
    a long list of addresses is joined to its terms only once.
    """
    doc_entities = mentions.select("doc_id", F.explode("entities").alias("name"))
    entity_counts = doc_entities.groupBy("name").agg(
        F.expr("bit_xor(xxhash64(doc_id)) AS entity"), F.count("*").alias("with_entity")
    )
    return lookup(doc_entities, entity_counts, "name").drop("name").distinct()


def _count_docs_per_term(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return ``(term, with_term)``: the corpus-wide document frequency of each term that co-occurs with an entity."""
    partial_counts = (
        repartition_if_small(texts)
        .select("text")
        .mapInArrow(_count_terms, "term string, documents long")
    )
    mention_terms = mentions.select(
        F.explode(F.concat("names", "others")).alias("term"),
        F.lit(0).alias("documents"),
    )
    aggregations = F.sum("documents").alias("with_term"), F.bool_or(
        F.col("documents") == 0
    ).alias("is_wanted")
    return (
        partial_counts.union(mention_terms)
        .groupBy("term")
        .agg(*aggregations)
        .where("is_wanted")
        .drop("is_wanted")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each word and generalised term."""
    schema = pa.schema({"term": pa.string(), "documents": pa.int64()})
    counts: Counter[str] = Counter()
    for batch in batches:
        for (text,) in iter_rows(batch, "text"):
            counts.update(_extract_terms(text))
        if len(counts) >= _MAX_COUNTED_TERMS:
            yield to_record_batch(list(counts.items()), schema)
            counts.clear()
    yield to_record_batch(list(counts.items()), schema)


def _find_words_outside_spans(text: str, spans: Sequence[Span]) -> list[re.Match]:
    span_mask = bytearray(len(text))
    for span in spans:
        span_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        word for word in _WORD.finditer(text) if span_mask.find(1, *word.span()) < 0
    ]


def _redact_text(text: str, disclosive_terms: set[str]) -> tuple[str, list[Span]]:
    replacements = {span: f"[{span.kind.upper()}]" for span in find_entities(text)}
    for word in (
        _find_words_outside_spans(text, list(replacements)) if disclosive_terms else ()
    ):
        if (term := word[0].lower()) in disclosive_terms:
            can_generalise = (
                len(term) > _GENERALISED_PREFIX_LENGTH
                and _generalise(term) not in disclosive_terms
            )
            kind, replacement = (
                ("generalised", _generalise(term))
                if can_generalise
                else ("removed", "[REMOVED]")
            )
            replacements[Span(kind, *word.span())] = replacement
    spans = sorted(replacements, key=lambda span: span.start)
    parts, cursor = [], 0
    for span in spans:
        if span.end > cursor:
            parts += text[cursor : span.start], replacements[span]
            cursor = span.end
    return "".join(parts) + text[cursor:], spans
