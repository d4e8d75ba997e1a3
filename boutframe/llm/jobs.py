"""Jobs that run the corpus operators on a directory of input tables.

The input tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Most jobs return a report
with one row per document, chunk or page. Use the underlying operators to get the texts, spans and files themselves.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.llm import (
    decontamination,
    exact_dedup,
    hard_negatives,
    html_extraction,
    line_dedup,
    manifest,
    mixing,
    packing,
    pii,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
)
from boutframe.llm.corpus import select_document_texts, read_corpus_table
from boutframe.llm.tokens import default_tokenizer_path
from boutframe.scratch import resolve_output_dir, releases_steps


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group identical texts, identify the canonical document of each group, and add each text's SHA-256."""
    docs = read_corpus_table(spark, input_dir, "documents")
    digests = select_document_texts(docs).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_path: str = ""
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each document chunk."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return packing.pack_documents(
        docs, tokenizer_path or default_tokenizer_path(), with_ids=False
    )


@releases_steps
def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        read_corpus_table(spark, input_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's PII entities by kind, and list the spans of the entities and of terms disclosing them."""
    detections = pii.sanitise(read_corpus_table(spark, input_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.ENTITY_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs, benchmark = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


@releases_steps
def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least 0.8 to an earlier line's."""
    return line_dedup.remove_repeated_lines(
        read_corpus_table(spark, input_dir, "documents").drop("n_chars")
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 20% holdout set."""
    docs, labels = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_documents(docs, toxicity.train_on_documents(docs, labels))
    return scored.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings, and hash the remainder."""
    return suffix_dedup.remove_repeats(
        read_corpus_table(spark, input_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeat_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every occurrence of each maximal repeat of at least 100 bytes, keyed by its first occurrence's position."""
    return suffix_dedup.repeat_groups(read_corpus_table(spark, input_dir, "documents"))


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, then read back and summarise each page."""
    base_dir = resolve_output_dir(spark, output_dir)
    streams = warc.write_archives(
        read_corpus_table(spark, input_dir, "pages"), f"{base_dir}/streams"
    )
    seekable = warc.normalise_archives(streams, f"{base_dir}/archives")
    if failure := seekable.filter("error IS NOT NULL").first():
        raise OSError(f"{failure.source} was not written whole: {failure.error}")
    return warc.describe_pages(warc.read_records(warc.read_index(seekable)))


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages whose markup identifies the article."""
    pages = read_corpus_table(spark, input_dir, "pages")
    weights = html_extraction.learn_weights(
        html_extraction.label_pages_from_markup(pages)
    )
    return html_extraction.extract_main_text(pages, weights)


def training_triples(
    spark: SparkSession, input_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings, using ids divisible by ``anchor_every`` as anchors."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    return hard_negatives.mine_hard_negatives(
        embeddings, F.col("vec_id") % anchor_every == 0
    )


def corpus_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest of all documents to ``manifest``, and return each source's subroot with the root."""
    manifest_dir = f"{resolve_output_dir(spark, output_dir)}/manifest"
    manifest.build_manifest(read_corpus_table(spark, input_dir, "documents")).save(
        manifest_dir
    )
    saved_manifest = manifest.Manifest.load(spark, manifest_dir)
    return saved_manifest.sources.drop("tree").withColumn(
        "root", F.lit(saved_manifest.root).cast("string")
    )


def verified_documents(
    spark: SparkSession, input_dir: str, manifest_dir: str = ""
) -> DataFrame:
    """Verify each document against a saved manifest, which defaults to ``<input_dir>/manifest``."""
    saved_manifest = manifest.Manifest.load(
        spark, manifest_dir or f"{input_dir}/manifest"
    )
    return manifest.verify_documents(
        saved_manifest, read_corpus_table(spark, input_dir, "documents")
    ).drop("proof")


def source_mix(
    spark: SparkSession,
    input_dir: str,
    weights: tuple[float, ...] = (5, 2, 1),
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Assign the weights round-robin to sources sorted by name, and report the words sampled from each document."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.repeating_weights(docs, weights), budget, max_copies, seed
    )
