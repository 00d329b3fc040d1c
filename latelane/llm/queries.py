"""Entry points that apply each operator to a full input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelane.llm import (
    byte_bpe,
    dimension_scan,
    line_templates,
    neighbour_descent,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from latelane.llm.inputs import (
    ENCODING_RANKS,
    PACKING_TOKENIZER,
    held_out,
    read_documents,
    read_table,
    tokenizer_file,
    training_labels,
)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's toxicity with a model trained to avoid bias against identity terms."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(toxicity.score_toxicity(docs, model), threshold)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = quality.KEEP_THRESHOLD
) -> DataFrame:
    """Score each document's prose quality with boosted trees trained on text statistics."""
    docs = read_documents(spark, data_dir)
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return _select_predictions(quality.score_quality(docs, model), threshold)


def simhash_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = simhash.simhash_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, min_documents: int = 5
) -> DataFrame:
    """Remove lines whose template recurs across documents, and report which lines were removed."""
    cleaned = line_templates.drop_recurring_lines(
        read_documents(spark, data_dir), min_documents
    )
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Count each vector's near duplicates with the same label, and flag the first vector in each group."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbour_descent.embedding_groups(
        embeddings, neighbour_descent.NNDescentConfig(threshold)
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours by cosine similarity for each vector whose id is divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return dimension_scan.search(dimension_scan.build_index(embeddings), queries, k)


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 256, out_dir: str | None = None
) -> DataFrame:
    """Assign each document a slot and shard, and write the shards under `out_dir` if it is given."""
    sharded_docs = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), sharding.shard_names(shards)
    )
    if out_dir:
        sharding.write_shards(sharded_docs, f"{out_dir}/shards")
    return sharded_docs


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the training sequence, offset and token id checksum of every document chunk."""
    docs = read_documents(spark, data_dir)
    chunks = packing.tokenise_and_split(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), capacity
    )
    return packing.place_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    model = byte_bpe.load_model(tokenizer_file(ENCODING_RANKS, tokenizer_dir))
    return byte_bpe.round_trip(read_documents(spark, data_dir), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document using regex rules and formats inferred from the rule matches."""
    kinds = F.lit([*secret_scan.RULES, secret_scan.INFERRED_KIND])

    def to_sortable_match(span: Column) -> Column:
        text = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"],
            F.array_position(kinds, span["kind"]),
            text.alias("text"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_match))["text"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    scanned_docs = secret_scan.find_secrets(
        docs, secret_scan.infer_formats(secret_scan.find_rule_matches(docs))
    )
    rule_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.INFERRED_KIND
    )
    return scanned_docs.select(
        "doc_id",
        *map(count_spans, secret_scan.RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(secret_scan.INFERRED_KIND),
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
