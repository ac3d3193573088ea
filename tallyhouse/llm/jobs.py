"""Job entry points. Each applies one operator to a full table and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import chat, likelihood_ratio, stages, url_rules
from tallyhouse.llm.decontamination import detect_contamination
from tallyhouse.llm.inputs import (
    CHAT_RANKS,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
    load_trusted_ids,
)
from tallyhouse.llm.near_duplicates import SimilarityConfig, find_duplicate_clusters
from tallyhouse.llm.personal_data import PII_TYPES, detect_pii
from tallyhouse.llm.sharding import shuffle_into_shards, write_shards
from tallyhouse.llm.site_quality import score_documents
from tallyhouse.llm.token_store import write_token_store
from tallyhouse.operators.frames import literal_df
from tallyhouse.sources.folders import resolve_target
from tallyhouse.sources.readers import read_table

SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Gambling, adult sites, online pharmacies, spam, advertising, and pages without prose.
BLOCKED_PATTERNS = (
    *("^casino^", "^poker^", "^free-bets^", "^betting^"),
    *("||adult^", "^porn^", "^xxx^"),
    *("^cheap^*pills^", "^viagra^"),
    *("||spam^", "^link-farm^"),
    *("||ads^", "||adserver^", "/banners/*.gif^"),
    *("/wp-login.php^", "/cart/add^", ".exe|"),
)


def shard_documents(
    spark: SparkSession,
    source: str,
    *,
    shards: int = 16,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Shuffle documents into shards with equal row counts, writing them to ``target`` if given."""
    sharded = shuffle_into_shards(read_table(spark, source, "documents"), shards, seed)
    if target:
        write_shards(sharded, target)
        sharded = spark.read.schema(sharded.schema).parquet(target)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def build_token_store(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 2,
    target: str | None = None,
) -> DataFrame:
    """Write a token store, then read back and checksum each document's token ids via its index."""
    docs = read_table(spark, source, "documents")
    target = resolve_target(spark, target)
    store = write_token_store(docs, resolve_tokenizer_path(tokenizer), target, end_id)
    return store.lookup(store.keys(spark)).select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def evaluate_document_quality(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = likelihood_ratio.LOG_RATIO_THRESHOLD,
) -> DataFrame:
    """Evaluate each document on length, repetition and similarity to trusted documents."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    weights = likelihood_ratio.fit_weights(docs, load_trusted_ids(spark, source))
    return likelihood_ratio.evaluate_quality(docs, weights, threshold).drop("text")


def cluster_near_duplicates(
    spark: SparkSession, source: str, *, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag each cluster's representative."""
    clusters = find_duplicate_clusters(read_table(spark, source, "documents"), likeness)
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def classify_page_urls(
    spark: SparkSession, source: str, *, patterns: str | None = None
) -> DataFrame:
    """Allow or block each page by its URL.

    ``patterns`` names a source table of (verdict, pattern) that overrides the built-in blocklist.
    """
    sites_df = literal_df(spark, ["verdict", "host", "path"], SITE_RULES)
    if patterns:
        patterns_df = read_table(spark, source, patterns)
    else:
        block_rules = [("block", pattern) for pattern in BLOCKED_PATTERNS]
        patterns_df = literal_df(spark, ["verdict", "pattern"], block_rules)
    rules = url_rules.compile_site_rules(sites_df).unionByName(
        url_rules.compile_pattern_rules(patterns_df)
    )
    pages = read_table(spark, source, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(pages, rules).drop("url")


def score_document_quality(
    spark: SparkSession, source: str, *, threshold: float = 0.5
) -> DataFrame:
    """Score each document using its text and its site's quality priors.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels")
    scores = score_documents(docs, labels, [col("source"), col("lang")], threshold)
    priors = {"host_prior": col("priors")[1], "path_prior": col("priors")[2]}
    return scores.withColumns(priors).drop("priors")


def chat_examples(
    spark: SparkSession,
    source: str,
    *,
    ranks: str = CHAT_RANKS,
    learn_turn_ends: bool = False,
) -> DataFrame:
    """Format conversations as token ids, with a loss mask over the assistant turns."""
    turns = read_table(spark, source, "conversations")
    return chat.format_conversations(
        turns, resolve_tokenizer_path(ranks), learn_turn_ends=learn_turn_ends
    )


def measure_benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and locate its longest match."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    overlap_df = detect_contamination(docs, read_table(spark, source, "benchmark"))
    lengths = col("matches.length")
    longest = get(
        "matches", array_position(lengths, array_max(lengths)).cast("int") - 1
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        *(
            longest[name].alias(f"longest_{name}")
            for name in ("length", "start", "item_id")
        ),
    )


def extract_pii_spans(spark: SparkSession, source: str) -> DataFrame:
    """Locate plain and obfuscated PII in each document without exposing the matched values."""

    def serialise_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return detect_pii(read_table(spark, source, "documents")).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(serialise_spans(plain_spans), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def audit_sentencepiece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash both results."""
    return stages.encode(spark, read_table(spark, source, "documents"), source).drop(
        "ids"
    )
