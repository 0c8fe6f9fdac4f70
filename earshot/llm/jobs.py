"""Jobs that apply one corpus operator to a whole table and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from earshot.functions.draws import SEED
from earshot.llm import (
    divergence,
    grading,
    mixing,
    packing,
    pattern_packing,
    pii,
    quality_rules,
    simhash,
    substrings,
)
from earshot.llm.corpus import read_corpus, to_utf8, word_count, split_words
from earshot.llm.fingerprints import fingerprint
from earshot.llm.negatives import mine_hard_negatives
from earshot.llm.sharding import assign_shards
from earshot.llm.site_templates import extract_articles
from earshot.llm.tokens import BYTE_TOKENIZER, get_tokenizer_path, token_pieces
from earshot.runtime import materialize

END_OF_DOCUMENT = 1
SHARDS = 24
ANCHOR_INTERVAL = 100
# Per-row storage overhead, excluding the text.
ROW_BYTES = 8
JUNK, TOXIC, CLEAN = range(3)


def personal_data(
    spark: SparkSession, data_dir: str, min_score: float = pii.MIN_SCORE
) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, and count and hash the spans of the four base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    detections = read_corpus(spark, data_dir).select(
        "doc_id", pii.detect_pii_spans("text", min_score).alias("found")
    )
    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing site template boilerplate."""
    articles = extract_articles(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Deduplicate passages, then count each document's removed words and hash the remaining ones."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus(spark, data_dir), window
    )
    text_hash = sha2(concat_ws(" ", split_words("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise all documents and assign each chunk to a position in a training sequence."""
    chunks = tokenize_with_checksums(
        read_corpus(spark, data_dir), capacity, tokenizer_path
    )
    return packing.pack_pieces(chunks.drop("ids"), capacity)


def tokenize_with_checksums(
    docs: DataFrame,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split documents into token chunks with checksums, returning ``doc_id, piece, start, length, ids_crc32, ids``."""
    chunks = token_pieces(docs, capacity, END_OF_DOCUMENT, tokenizer_path)
    return chunks.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32", "ids"
    )


def quality_grades(
    spark: SparkSession,
    data_dir: str,
    min_probability: float = 0.5,
    max_examples: int = grading.MAX_EXAMPLES,
) -> DataFrame:
    """Fit a junk (0), toxic (1), clean (2) ordinal model on the labels, and flag likely clean documents as ``kept``.

    Labels whose grade cannot be determined because of nulls are ignored.
    """
    docs = read_corpus(spark, data_dir)
    model = grading.fit_ordinal_model(
        docs, add_grade_column(read_corpus(spark, data_dir, "labels")), max_examples
    )
    return model.grade(docs.select("doc_id", "text"), CLEAN, min_probability).drop(
        "text"
    )


def add_grade_column(labels: DataFrame) -> DataFrame:
    toxicity_grade = when(col("toxic") > 0, TOXIC).when(col("toxic") == 0, CLEAN)
    return labels.withColumn(
        "grade",
        when(col("quality") == 0, JUNK).when(col("quality") > 0, toxicity_grade),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    false_alarms: float = quality_rules.FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Compute quality metrics, and reject short or repetitive documents and outliers per language and source."""
    results = quality_rules.evaluate_documents(
        read_corpus(spark, data_dir), false_alarms=false_alarms
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a short fingerprint for each document. Identical texts get the same fingerprint."""
    return read_corpus(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    budget_share: float = mixing.BUDGET_SHARE,
    max_epochs: float = mixing.MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Count the words sampled from each document for a mix whose source weights cycle through 3, 1, 2.

    ``taken_by_shard`` breaks that count down by shard, according to the apportioned quotas.
    """
    doc_sizes = materialize(
        read_corpus(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    plan = mixing.plan_mix(
        doc_sizes,
        col("size"),
        budget_share=budget_share,
        max_epochs=max_epochs,
        seed=seed,
    )
    return plan.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "taken_by_shard"
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.RADIUS,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    groups = simhash.near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words, radius
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts.

    ``law`` names the balancing criterion. Adding a shard recomputes all byte-balanced boundaries, so
    ``grown_shard``, which would hold a row's next shard under key-based sharding, is null.
    """
    text = to_utf8("text")
    doc_stats = materialize(
        read_corpus(spark, data_dir).select(
            "doc_id",
            (length(text).cast("bigint") + ROW_BYTES).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(sha2(text, 256)).alias("text_sha256"),
        )
    )
    return assign_shards(doc_stats, shards, col("size"), col("text_sha256")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def source_divergence(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = divergence.MIN_DOCUMENTS,
    top_terms: int = divergence.TOP_TERMS,
) -> DataFrame:
    """For each source, rank same-language sources by word distribution divergence, and rank its distinctive terms."""
    audit = divergence.SourceAudit.of(read_corpus(spark, data_dir), min_documents)
    pairs = audit.pairs().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    return pairs.union(
        audit.terms(top_terms).selectExpr(
            "lang", "source", "'term'", "term", "value", "rank"
        )
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Mine training triplets for the embeddings whose id is divisible by ``anchor_every``, against all others."""
    return mine_hard_negatives(
        read_corpus(spark, data_dir, "embeddings"), col("vec_id") % anchor_every == 0
    )


def pattern_packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = pattern_packing.SEQUENCE_TOKENS,
    max_padding: float = pattern_packing.MAX_PADDING,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise all documents and pack them into sequences, using patterns with little padding and few splits."""
    tokenizer_path = tokenizer_path or get_tokenizer_path(BYTE_TOKENIZER)
    chunks = token_pieces(
        read_corpus(spark, data_dir), capacity, END_OF_DOCUMENT, tokenizer_path
    )
    packed = pattern_packing.pack_by_patterns(
        chunks.drop("piece"), capacity, max_padding
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
