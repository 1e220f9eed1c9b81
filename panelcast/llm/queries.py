"""Jobs that run each corpus operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from panelcast.llm.encoding import TextEncoder
from panelcast.llm.exact_duplicates import find_exact_duplicate_groups
from panelcast.llm.mixing import Mixture, mix_sources
from panelcast.llm.near_duplicates import find_near_duplicate_groups
from panelcast.llm.neighbours import VectorIndex
from panelcast.llm.packing import tokenize_and_chunk, pack_pieces
from panelcast.llm.personal_data import find_personal_data, fit_tagger
from panelcast.llm.personal_examples import annotate_by_patterns
from panelcast.llm.personal_patterns import PII_KINDS
from panelcast.llm.quality import fit_quality_classifier, score_quality
from panelcast.llm.texts import get_vocabulary_path
from panelcast.llm.token_counts import count_tokens, read_wordpiece_vocabulary
from panelcast.llm.toxicity import score_toxicity
from panelcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    classify_urls,
    label_by_host_words,
)
from panelcast.operators.skew import Lookup
from panelcast.sources.tables import read_table_by_name

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    pieces = read_wordpiece_vocabulary(
        vocabulary or get_vocabulary_path(COUNTING_VOCABULARY)
    )
    return count_tokens(read_table_by_name(spark, data_dir, "documents"), pieces)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of pattern matches, plus all detected spans."""
    docs = read_table_by_name(spark, data_dir, "documents")
    pii_df = find_personal_data(docs, fit_tagger(annotate_by_patterns(docs)))
    pattern_matches = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_matches, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table_by_name(spark, data_dir, "documents")
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vec_id divisible by 20."""
    vectors = read_table_by_name(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.where(col("vec_id") % 20 == 0), k=20
    )


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5 times the corpus size, using each document at most twice."""
    return mix_sources(
        docs, array("source"), SOURCE_WEIGHTS, total_share=1.5, max_passes=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mixture, and its source's target."""
    mixture = build_training_mixture(read_table_by_name(spark, data_dir, "documents"))
    quotas = Lookup.of(mixture.quotas.withColumn("sources", array("source")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    joined_df = quotas.attach(mixture.documents, ["sources"])
    return joined_df.select("doc_id", "size", "source_size", "target", sampled_words)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. The model's labels come from blocklisted keywords in hostnames."""
    pages = read_table_by_name(spark, data_dir, "pages")
    return classify_urls(pages, UrlModel.fit(label_by_host_words(pages)), URL_RULES)


def pack_documents(docs: DataFrame) -> DataFrame:
    encoder = TextEncoder(
        docs.sparkSession, get_vocabulary_path(PACKING_TOKENIZER), by_word=True
    )
    chunks = tokenize_and_chunk(docs, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(chunks, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in the training sequences."""
    return pack_documents(read_table_by_name(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    groups = find_exact_duplicate_groups(
        read_table_by_name(spark, data_dir, "documents")
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    labels = read_table_by_name(spark, data_dir, "labels").where(~is_held_out)
    labels = labels.select("doc_id", col("toxic").alias("label"))
    scores = score_toxicity(read_table_by_name(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def fit_and_score_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a quality classifier on the labelled documents in ``data_dir`` and score ``docs``.

    Documents have no URL, so source is used as the host and language as the path.
    """
    labels = read_table_by_name(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    classifier = fit_quality_classifier(
        read_table_by_name(spark, data_dir, "documents"), labels
    )
    return score_quality(docs, classifier, host=col("source"), path=col("lang"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag."""
    return fit_and_score_quality(
        spark, read_table_by_name(spark, data_dir, "documents"), data_dir
    ).drop("text_hash")
