"""Ready-made jobs of ``(spark, folder)`` that apply the operators to whole tables and return digests of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piilens.llm import chat, clusters, decontaminate, language_model, near_copies, packing, personal_data, repeats, search, secrets, token_counts, toxicity


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Test passages of ten words in every document, so that contaminated documents can be removed."""
    found = decontaminate.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 subwords."""
    return packing.pack(packing.token_pieces(read(spark, folder, "documents"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, of its fields and of its lines."""
    return token_counts.section_tokens(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and where they stand."""
    kinds = [rule.kind for rule in secrets.RULES]
    listed = lambda most: F.concat_ws(",", F.transform(
        F.filter("spans", lambda s: s["rule"] < most),
        lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, kinds)), s["rule"]), s["start"].cast("string"), s["end"].cast("string")),
    ))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["rule"] == kinds.index(kind))).cast("long")
    return secrets.secret_findings(read(spark, folder, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(3), 256).alias("base_sha256"), listed(len(kinds)).alias("spans"),
    )


#: Order matters: whether a document is junk helps to judge whether it is toxic.
TOXICITY_CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}


def scored_toxicity(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents with the chain's verdict, fitted on the folder's labelled rows."""
    chain = toxicity.fit_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), TOXICITY_CATEGORIES)
    return toxicity.toxicity(documents, chain)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each toxicity category for every document, and the verdict."""
    return scored_toxicity(spark, read(spark, folder, "documents").select("doc_id", "text"), folder).select(
        "doc_id", *(F.get("probabilities", F.lit(i)).alias(name) for i, name in enumerate(("p_low_quality", "p_toxic"))), "toxic"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the sequences and return digests of what was read."""
    read_again = chat.read_back(chat.chat_sequences(conversations))
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_again.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars",
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors for every fiftieth embedding."""
    vectors = read(spark, folder, "embeddings")
    return search.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5, scale=256.0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of equal texts, its group of near copies and its number of links."""
    return near_copies.near_copies(read(spark, folder, "documents"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier in the corpus."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return repeats.without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is under a language model of the corpus."""
    return language_model.text_scores(read(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with how tight each is."""
    centroid = F.concat_ws(",", F.transform("centroid", lambda x: x.cast("string")))
    return clusters.clusters(read(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256")
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by patterns and by a model that has learned from reviewed service tickets."""
    labels = read(spark, folder, "ticket_labels").groupBy("ticket_id").agg(F.collect_list(
        F.struct(F.col("entity_type").alias("label"), F.col("start_pos").alias("start"), F.col("end_pos").alias("end"))
    ).alias("spans"))
    labels = labels.withColumn("spans", F.filter("spans", lambda s: s["label"].isNotNull() & s["start"].isNotNull() & s["end"].isNotNull()))
    reviewed = read(spark, folder, "service_tickets").join(labels, "ticket_id").select(F.col("body").alias("text"), "spans")
    documents = read(spark, folder, "documents")
    found = personal_data.personal_spans(documents, personal_data.fit_tagger(reviewed, documents))

    kinds = [kind.name for kind in personal_data.KINDS]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, kinds)), s["kind"]), s["start"].cast("string"), s["end"].cast("string")
    )))
    fixed = F.filter("spans", lambda s: ~s["learned"])
    return found.select(
        "doc_id", *(F.size(F.filter(fixed, lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(kinds)),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
